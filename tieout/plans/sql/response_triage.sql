-- uses: parsed_responses
SELECT response_id, request_id, status,
    CASE WHEN status IN ('ok', 'empty', 'short_row') THEN len(data) END AS num_rows
FROM parsed_responses
