-- uses: kept_responses, envelope_decode
WITH attempts AS (
    SELECT request_id, window_start, window_end, count(*) AS num_attempts,
        count(*) FILTER (status NOT IN ('ok', 'empty')) AS num_failures
    FROM parsed_responses
    GROUP BY ALL
), profits AS (
    SELECT response_id, sum(TRY_CAST(cell AS DECIMAL(28, 6))) AS amount
    FROM envelope_decode
    WHERE header = 'profit'
        AND regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    GROUP BY ALL
)
SELECT attempts.*, response_id AS kept_response_id, num_rows,
    CASE WHEN response_id IS NOT NULL THEN coalesce(amount, 0) END AS profit
FROM attempts
LEFT JOIN kept_responses USING (request_id, window_start, window_end)
LEFT JOIN profits USING (response_id)
