-- Every cell under a header. DuckDB reads fractions as doubles, so long ones are tested apart.
-- uses: parsed_responses
WITH data_rows AS (
    SELECT response_id, headers, unnest(range(len(data))) AS row_no, unnest(data) AS cells
    FROM parsed_responses
    WHERE status = 'ok'
), positioned AS (
    SELECT response_id, row_no, unnest(range(len(headers))) AS header_no,
        unnest(headers) AS header, unnest(cells[:len(headers)]) AS cell
    FROM data_rows
)
SELECT response_id, CAST(row_no AS INT) AS row_no, header_no, header,
    CASE WHEN json_type(cell) = 'DOUBLE'
        THEN rtrim(rtrim((cell ->> '$')::DECIMAL(38, 15)::VARCHAR, '0'), '.')
        ELSE cell ->> '$' END AS cell
FROM positioned
