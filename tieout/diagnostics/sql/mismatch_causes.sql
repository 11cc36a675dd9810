-- uses: reconcile_by_key
SELECT site_id, hotelCode, date, channelName, subChannelName, revenue_diff,
    CASE
        WHEN least(feed_lines, fact_lines) > 0 AND greatest(@bookings_diff, @roomNights_diff) < 0.01
            AND abs(revenue_diff) < 1 THEN 'rounding'
        WHEN (SELECT greatest(@sum(o.bookings_diff), @sum(o.roomNights_diff), @sum(o.revenue_diff))
            FROM reconcile_by_key o
            WHERE o.site_id = k.site_id AND o.hotelCode = k.hotelCode AND o.date = k.date
        ) < 0.01 THEN 'channel_shift'
        WHEN EXISTS (FROM reconcile_by_key o
            WHERE o.site_id = k.site_id AND o.hotelCode = k.hotelCode
                AND o.channelName = k.channelName AND o.subChannelName = k.subChannelName
                AND abs(o.date - k.date) = 1 AND abs(o.bookings_diff + k.bookings_diff) < 0.01
                AND abs(o.roomNights_diff + k.roomNights_diff) < 0.01
                AND abs(o.revenue_diff + k.revenue_diff) < 0.01
        ) THEN 'day_shift'
        WHEN fact_lines = 0 THEN 'feed_only'
        WHEN feed_lines = 0 THEN 'warehouse_only'
        WHEN [bookings_diff, roomNights_diff, revenue_diff] IN (
            [bookings_pm, roomNights_pm, revenue_pm],
            [-bookings_enterprise, -roomNights_enterprise, -revenue_enterprise]) THEN 'doubled'
        WHEN greatest(@bookings_diff, @roomNights_diff) < 0.01 THEN 'revenue_only'
        ELSE 'other'
    END AS cause
FROM reconcile_by_key k
WHERE hasDiff = 1
