-- uses: key_lines
WITH cancelled AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, -bookings AS bookings,
        -roomNights AS roomNights, -l.revenue AS revenue,
        count(*) FILTER (side = 'feed') AS feed_cancellations,
        count(*) FILTER (side = 'warehouse') AS fact_cancellations,
        min(arrived_at) FILTER (side = 'warehouse') AS cancelled_at
    FROM key_lines l
    WHERE l.revenue < 0
    GROUP BY ALL
)
SELECT c.* EXCLUDE (cancelled_at),
    CAST(min(cancelled_at)::DATE - min(arrived_at)::DATE AS INT) AS days_to_cancel
FROM cancelled c
LEFT JOIN (SELECT * FROM key_lines WHERE side = 'warehouse')
    USING (site_id, hotelCode, date, channelName, subChannelName, bookings, roomNights, revenue)
WHERE fact_cancellations > feed_cancellations
GROUP BY ALL
