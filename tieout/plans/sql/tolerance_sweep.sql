-- uses: reconcile_by_key
WITH judged AS (
    SELECT *, greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= tolerance AS exceeds
    FROM (
        SELECT site_id, unnest([0.005, 0.01, 0.05, 1, 10, 100])::DECIMAL(38, 6) AS tolerance
        FROM sites
    ) LEFT JOIN reconcile_by_key USING (site_id)
)
SELECT site_id, tolerance, count(exceeds) AS num_keys, count(*) FILTER (exceeds) AS num_mismatches,
    sum(if(NOT exceeds, @revenue_diff, 0)) AS accepted_revenue_diff,
    if(num_mismatches > 0, 'Failure', 'Success') AS status
FROM judged
GROUP BY site_id, tolerance
