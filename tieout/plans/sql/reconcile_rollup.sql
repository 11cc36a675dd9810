-- uses: reconcile_by_key
SELECT CASE grouping(site_id, month_start, channelName)
        WHEN 0 THEN 'channel' WHEN 1 THEN 'month' WHEN 3 THEN 'site' ELSE 'all' END AS grain,
    site_id, month_start, channelName, count(*) AS num_keys,
    count(*) FILTER (k.hasDiff = 1) AS num_mismatches, sum(k.bookings_diff) AS bookings_diff,
    sum(k.roomNights_diff) AS roomNights_diff, sum(k.revenue_diff) AS revenue_diff,
    sum(@k.revenue_diff) AS gross_revenue_diff,
    CAST(greatest(@sum(k.bookings_diff), @sum(k.roomNights_diff), @sum(k.revenue_diff)) >= 0.01
        AS INT) AS hasDiff
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM reconcile_by_key) k
GROUP BY ROLLUP (site_id, month_start, channelName)
HAVING count(*) > 0
