-- uses: reconcile_all_sites
WITH totals AS (
    SELECT site_id, hotel AS hotelCode, CAST(day AS VARCHAR) AS date, channel AS channelName,
        sub_channel AS subChannelName, count(*) FILTER (sign = 1) AS feed_side_rows,
        count(*) FILTER (sign = -1) AS warehouse_side_rows,
        greatest(@sum(sign * bookings), @sum(sign * roomNights), @sum(sign * revenue)) < 0.01
            AS totals_agree
    FROM (SELECT *, if(side = 'feed', 1, -1) AS sign FROM prepared_sides WHERE trigger_id IS NULL)
    GROUP BY ALL
), pairs AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, count(*) AS comparison_rows,
        count(*) FILTER (hasDiff = 1) AS flagged_rows
    FROM reconcile_all_sites
    WHERE brand_enterprise IS NOT NULL AND brand_pm IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (totals_agree), totals_agree, totals_agree AND flagged_rows > 0 AS is_false_alarm
FROM totals JOIN pairs USING (site_id, hotelCode, date, channelName, subChannelName)
WHERE comparison_rows > 1
