-- uses: reconcile_by_key
WITH runs AS (
    SELECT *, max(date) OVER (PARTITION BY site_id, hotelCode, channelName, subChannelName) latest,
        date - CAST(row_number() OVER (
            PARTITION BY site_id, hotelCode, channelName, subChannelName, hasDiff ORDER BY date
        ) AS INT) AS run
    FROM reconcile_by_key
)
SELECT site_id, hotelCode, channelName, subChannelName, min(date) AS first_day,
    max(date) AS last_day, CAST(count(*) AS INT) AS num_days, sum(revenue_diff) AS revenue_diff,
    max(date) = latest AS is_ongoing
FROM runs
WHERE hasDiff = 1
GROUP BY site_id, hotelCode, channelName, subChannelName, run, latest
HAVING count(*) >= 3
