-- The lines of the listed sites with both sides cleaned alike.
-- uses: spelled_lines
SELECT side, site_id, coalesce(hotel, '') AS hotelCode, day AS date,
    coalesce(channel, '') AS channelName, coalesce(sub_channel, '') AS subChannelName,
    raw_hotel, raw_channel, raw_sub_channel, brand, arrived_at,
    CASE side WHEN 'feed' THEN 1 ELSE -1 END AS sign,
    coalesce(bookings, 0) AS bookings, coalesce(roomNights, 0) AS roomNights,
    coalesce(revenue, 0) AS revenue, coalesce(consumedRevenue, 0) AS consumedRevenue
FROM spelled_lines
WHERE is_listed AND channel IS DISTINCT FROM 'SEO'
