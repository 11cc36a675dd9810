-- uses: envelope_decode
WITH pairs AS (
    SELECT request_id, window_start, window_end,
        first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
        last(response_id ORDER BY fetched_at, response_id) AS last_response_id
    FROM parsed_responses
    WHERE status IN ('ok', 'empty')
    GROUP BY ALL
    HAVING count(*) > 1
), records AS (
    SELECT response_id, row_no, list([header, cell] ORDER BY header) AS record
    FROM (SELECT response_id, unnest(range(len(data))) AS row_no FROM parsed_responses)
    LEFT JOIN envelope_decode USING (response_id, row_no)
    GROUP BY ALL
), copies AS (
    SELECT pairs.*, record, count(*) FILTER (response_id = last_response_id)
        - count(*) FILTER (response_id = first_response_id) AS surplus
    FROM pairs LEFT JOIN records ON response_id IN (first_response_id, last_response_id)
    GROUP BY ALL
)
SELECT request_id, window_start, window_end, first_response_id, last_response_id,
    CAST(sum(greatest(-surplus, 0)) AS BIGINT) AS rows_removed,
    CAST(sum(greatest(surplus, 0)) AS BIGINT) AS rows_added, bool_and(surplus = 0) AS is_stable
FROM copies
GROUP BY ALL
