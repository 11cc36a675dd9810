-- uses: reconcile_by_key
WITH totals AS (
    SELECT site_id, hotelCode, count(*) AS num_keys,
        count(*) FILTER (hasDiff = 1) AS num_mismatches,
        sum(if(hasDiff = 1, revenue_diff, 0)) AS net_revenue_diff,
        sum(if(hasDiff = 1, @revenue_diff, 0)) AS gross_revenue_diff,
        max(date) FILTER (hasDiff = 1) AS last_mismatch_day
    FROM reconcile_by_key
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS hotel_rank,
    CAST(sum(gross_revenue_diff) OVER ranking AS DOUBLE)
        / nullif(sum(gross_revenue_diff) OVER (PARTITION BY site_id), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (PARTITION BY site_id ORDER BY gross_revenue_diff DESC, hotelCode)
