-- uses: paired_sides
SELECT *
FROM paired_sides p
WHERE trigger_id = (
    SELECT t.trigger_id
    FROM run_triggers t
    WHERE t.site_id = p.site_id
        AND CAST(triggered_at AS DATE) - CAST(p.date AS DATE) BETWEEN 1 AND 30
    ORDER BY triggered_at DESC, t.trigger_id DESC
    LIMIT 1)
