-- uses: key_lines
WITH checks AS (
    SELECT DISTINCT site_id, hotelCode, date, channelName, subChannelName,
        CAST(arrived_at AS DATE) + unnest([0, 1]) + INTERVAL 6 HOURS AS checked_at
    FROM key_lines
), states AS (
    SELECT checks.*, sum(sign * revenue) AS revenue_diff,
        greatest(@sum(sign * bookings), @sum(sign * roomNights), @sum(sign * revenue)) >= 0.01
            AS mismatches
    FROM checks JOIN key_lines USING (site_id, hotelCode, date, channelName, subChannelName)
    WHERE arrived_at <= checked_at
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue_diff, mismatches), if(mismatches, 'opened', 'closed') AS transition,
    revenue_diff
FROM states
QUALIFY mismatches != lag(mismatches, 1, false) OVER (
    PARTITION BY site_id, hotelCode, date, channelName, subChannelName ORDER BY checked_at)
