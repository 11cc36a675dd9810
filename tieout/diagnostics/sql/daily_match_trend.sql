-- uses: reconcile_by_key
WITH days AS (
    SELECT site_id, channelName, date, count(*) AS num_keys,
        count(*) FILTER (hasDiff = 1) AS num_mismatches, sum(revenue_diff) AS revenue_diff
    FROM reconcile_by_key
    GROUP BY ALL
)
SELECT d.*,
    sum(e.num_mismatches) FILTER (d.date - e.date < 7)
        / sum(e.num_keys) FILTER (d.date - e.date < 7) AS rate_7d,
    sum(e.num_mismatches) FILTER (d.date - e.date < 30)
        / sum(e.num_keys) FILTER (d.date - e.date < 30) AS rate_30d,
    sum(e.revenue_diff) AS running_revenue_diff
FROM days d
JOIN days e ON e.site_id = d.site_id AND e.channelName = d.channelName AND e.date <= d.date
GROUP BY ALL
