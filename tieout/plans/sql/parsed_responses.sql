-- Each distinct response with its status, its headers and its rows of JSON cells.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
    FROM report_responses
), parts AS (
    SELECT *, json_extract_string(document, '$.headers[*]') AS headers,
        [json_extract(cells, '$[*]') FOR cells IN json_extract(document, '$.data[*]')] AS data
    FROM documents
)
SELECT *,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(json_type(document, '$.headers'), 'NULL') = 'NULL' THEN 'missing_headers'
        WHEN json_type(document, '$.headers') != 'ARRAY'
            OR json_type(document, '$.data') IS DISTINCT FROM 'ARRAY'
            OR len([t FOR t IN json_type(document, '$.headers[*]') IF t != 'VARCHAR']) > 0
            OR len([t FOR t IN json_type(document, '$.data[*]') IF t != 'ARRAY']) > 0
            THEN 'malformed'
        WHEN len(data) = 0 THEN 'empty'
        WHEN list_min([len(cells) FOR cells IN data]) < len(headers) THEN 'short_row'
        ELSE 'ok'
    END AS status
FROM parts
