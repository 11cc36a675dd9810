-- uses: key_lines
WITH amounts AS (
    SELECT *, unnest(['bookings', 'roomNights', 'revenue', 'consumedRevenue']) AS metric,
        unnest([bookings, roomNights, revenue, consumedRevenue]) AS amount,
        unnest([0, 0, 0.01, 0.05]) AS share
    FROM key_lines
)
SELECT site_id, hotelCode, date, channelName, subChannelName, metric,
    sum(if(sign = 1, amount, 0)) AS feed_value, sum(if(sign = -1, amount, 0)) AS warehouse_value,
    feed_value - warehouse_value AS diff
FROM amounts
GROUP BY site_id, hotelCode, date, channelName, subChannelName, metric, share
HAVING abs(diff) >= greatest(0.01, share * abs(warehouse_value))
