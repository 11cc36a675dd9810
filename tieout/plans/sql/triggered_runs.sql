-- uses: paired_sides
WITH counts AS (
    SELECT trigger_id, count(*) AS records, count(*) FILTER (hasDiff = 1) AS mismatches
    FROM paired_sides
    GROUP BY ALL
)
SELECT t.trigger_id, t.site_id, strftime(triggered_at, '%Y-%m-%d %H:%M:%S') AS executetime,
    CAST(CAST(triggered_at AS DATE) - 30 AS VARCHAR) AS start_date_compare,
    CAST(CAST(triggered_at AS DATE) - 1 AS VARCHAR) AS end_date_compare,
    CASE WHEN s.site_id IS NOT NULL THEN coalesce(records, 0) END AS num_records,
    CASE WHEN s.site_id IS NOT NULL THEN coalesce(mismatches, 0) END AS num_mismatches,
    num_mismatches = 0 AS is_full_match,
    CASE is_full_match WHEN true THEN 'Success' WHEN false THEN 'Failure' ELSE 'Error' END AS status
FROM (SELECT DISTINCT * FROM run_triggers) t
LEFT JOIN sites s ON s.site_id = t.site_id
LEFT JOIN counts c ON c.trigger_id = t.trigger_id
