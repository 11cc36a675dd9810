-- uses: spelled_lines
SELECT site_id, CAST(day AS VARCHAR) AS date, coalesce(hotel, '') AS hotelCode, brand,
    channel AS channelName, coalesce(sub_channel, '') AS subChannelName,
    coalesce(sum(bookings), 0) AS bookings, coalesce(sum(roomNights), 0) AS roomNights,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(consumedRevenue), 0) AS consumedRevenue,
    count(*) AS num_lines, max(arrived_at) AS last_received_at
FROM spelled_lines
WHERE side = 'feed' AND channel != 'SEO'
GROUP BY ALL
