-- uses: reconcile_by_key
WITH days AS (
    SELECT site_id, channelName, date, sum(revenue_diff) AS revenue_diff
    FROM reconcile_by_key
    GROUP BY ALL
), histories AS (
    SELECT d.*, list(CAST(e.revenue_diff AS DECIMAL(38, 8))) AS history
    FROM days d
    JOIN days e ON e.site_id = d.site_id AND e.channelName = d.channelName
        AND d.date - e.date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) >= 7
), spreads AS (
    SELECT *, list_median([abs(gap - middle) FOR gap IN history]) AS spread
    FROM (SELECT *, list_median(history) AS middle FROM histories)
)
SELECT site_id, channelName, date, revenue_diff, CAST(middle AS DOUBLE) AS median_diff,
    CAST(spread AS DOUBLE) AS mad,
    abs(revenue_diff - middle) >= 0.01 AND abs(revenue_diff - middle) > 5 * spread AS is_anomaly
FROM spreads
