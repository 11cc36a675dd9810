-- uses: request_validation, kept_responses
WITH days AS (
    SELECT request_id, CAST(unnest(generate_series(
        TRY_CAST(start_date AS DATE), TRY_CAST(end_date AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM report_requests JOIN request_validation USING (request_id)
    WHERE verdict = 'ok'
), faulty AS (
    SELECT d.request_id, day, if(count(response_id) = 0, 'gap', 'overlap') AS kind
    FROM days d
    LEFT JOIN kept_responses k
        ON k.request_id = d.request_id AND day BETWEEN window_start AND window_end
    GROUP BY d.request_id, day
    HAVING count(response_id) != 1
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY request_id, kind ORDER BY day) AS INT) run
    FROM faulty
)
SELECT request_id, min(day) AS first_day, max(day) AS last_day, kind,
    CAST(count(*) AS INT) AS num_days
FROM runs
GROUP BY request_id, kind, run
