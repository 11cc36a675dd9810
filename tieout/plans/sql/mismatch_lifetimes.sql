-- uses: keys_per_run
WITH flagged AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName,
        min(triggered_at) AS first_flagged_at, max(triggered_at) AS last_flagged_at,
        count(*) AS runs_flagged
    FROM keys_per_run
    WHERE hasDiff = 1
    GROUP BY ALL
), followed AS (
    SELECT *, (SELECT min(triggered_at) FROM run_triggers t
        WHERE t.site_id = f.site_id AND triggered_at > last_flagged_at) AS closed_at
    FROM flagged f
)
SELECT * EXCLUDE (closed_at),
    CASE WHEN closed_at IS NULL THEN 'open' WHEN date >= CAST(closed_at AS DATE) - 30
        THEN 'resolved' ELSE 'aged_out' END AS outcome,
    closed_at
FROM followed
