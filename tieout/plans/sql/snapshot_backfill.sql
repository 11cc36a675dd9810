-- uses: paired_sides
WITH snapshots AS (
    SELECT site_id, strftime(triggered_at, '%Y-%m-%d_%H-%M-%S') AS dt,
        arg_max(trigger_id, triggered_at) AS trigger_id
    FROM run_triggers
    GROUP BY ALL
)
SELECT site_id, dt, date, count(*) AS num_records,
    count(*) FILTER (hasDiff = 1) AS num_mismatches, sum(revenue_diff) AS revenue_diff
FROM paired_sides JOIN snapshots USING (site_id, trigger_id)
GROUP BY ALL
