-- uses: reconcile_by_key
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY side, site_id, hotelCode, date, channelName,
        subChannelName, bookings, roomNights, revenue) AS copy_no
    FROM key_lines
), remedies AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, remedy
    FROM (SELECT *, unnest(['feed', 'warehouse', 'both']) AS remedy FROM numbered)
    WHERE copy_no = 1 OR remedy NOT IN (side, 'both')
    GROUP BY ALL
    HAVING greatest(@sum(sign * bookings), @sum(sign * roomNights), @sum(sign * revenue)) < 0.01
)
SELECT site_id, hotelCode, date, channelName, subChannelName, revenue_diff,
    arg_min(remedy, list_position(['feed', 'warehouse', 'both'], remedy)) AS repeated_on
FROM reconcile_by_key JOIN remedies USING (site_id, hotelCode, date, channelName, subChannelName)
WHERE hasDiff = 1
GROUP BY ALL
