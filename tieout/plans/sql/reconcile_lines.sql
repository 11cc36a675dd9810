-- uses: key_lines
SELECT site_id, hotelCode, date, channelName, subChannelName,
    CAST(bookings AS DECIMAL(38, 6)) AS bookings, CAST(roomNights AS DECIMAL(38, 6)) AS roomNights,
    CAST(revenue AS DECIMAL(38, 6)) AS revenue,
    count(*) FILTER (sign = 1) AS feed_copies, count(*) FILTER (sign = -1) AS fact_copies
FROM key_lines
GROUP BY ALL
HAVING feed_copies != fact_copies
