-- The latest usable response of each window.
-- uses: parsed_responses
SELECT response_id, request_id, window_start, window_end, len(data) AS num_rows
FROM parsed_responses
WHERE status IN ('ok', 'empty')
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id, window_start, window_end ORDER BY fetched_at DESC, response_id DESC)
