-- uses: parsed_responses
WITH failures AS (
    SELECT site_id, publisher, fetched_at, status, fetched_at > INTERVAL 10 MINUTES
        + lag(fetched_at) OVER (PARTITION BY site_id, publisher ORDER BY fetched_at) AS after_pause
    FROM parsed_responses LEFT JOIN report_requests USING (request_id)
    WHERE status NOT IN ('ok', 'empty')
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
        OVER (PARTITION BY site_id, publisher ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT site_id, publisher, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS num_failures, count(*) FILTER (status = 'http_error') AS num_http_errors
FROM numbered
GROUP BY site_id, publisher, outage
