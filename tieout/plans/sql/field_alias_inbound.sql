-- uses: parsed_responses
WITH sent AS (
    SELECT response_id, publisher, document -> '$.pretty_headers' AS labels,
        unnest(range(len(headers))) AS header_no, unnest(headers) AS api_name
    FROM parsed_responses LEFT JOIN report_requests USING (request_id)
    WHERE status IN ('ok', 'empty', 'short_row')
)
SELECT response_id, CAST(header_no AS INT) AS header_no, api_name,
    CASE
        WHEN publisher = 'hpa' AND api_name = 'search_type' THEN 'placement'
        WHEN publisher = 'hpa' AND api_name = 'true_rank_avg' THEN 'rank_avg'
        WHEN publisher = 'trivago' AND api_name = 'pos_avg' THEN 'rank_avg'
        ELSE api_name
    END AS caller_name,
    CASE WHEN json_type(labels) = 'OBJECT' AND json_type(labels, '/' || api_name) = 'VARCHAR'
        THEN json_extract_string(labels, '/' || api_name) END AS display_label
FROM sent
