-- uses: parsed_responses, response_ingest, report_query, request_validation
WITH days AS (
    SELECT request_id, CAST(unnest(generate_series(
        TRY_CAST(start_date AS DATE), TRY_CAST(end_date AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
    FROM report_requests JOIN request_validation USING (request_id)
    WHERE verdict = 'ok' AND 'report_date' IN dimensions
), owned AS (
    SELECT d.request_id, date, CAST(date AS VARCHAR) AS report_date,
        arg_max(response_id, (fetched_at, response_id)) AS response_id
    FROM days d
    LEFT JOIN parsed_responses r ON r.request_id = d.request_id AND status IN ('ok', 'empty')
        AND date BETWEEN window_start AND window_end
    GROUP BY ALL
), numbers AS (
    SELECT response_id, report_date,
        CASE WHEN regexp_full_match(COLUMNS('^(transactions|profit|custom_.*)$'),
                '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
            THEN TRY_CAST(COLUMNS('^(transactions|profit|custom_.*)$') AS DECIMAL(28, 6))
        END AS "\1"
    FROM response_ingest
), repaired AS (
    SELECT *, 'stored' AS origin FROM owned JOIN numbers USING (response_id, report_date)
    UNION ALL BY NAME
    SELECT *, 'refetched' AS origin FROM owned JOIN report_query USING (request_id, report_date)
    WHERE response_id IS NULL
)
SELECT request_id, date, origin, response_id, count(*) AS num_rows,
    sum(transactions) AS transactions, sum(profit) AS profit,
    sum(custom_decimal_4) AS custom_decimal_4, sum(custom_integer_3) AS custom_integer_3
FROM repaired
GROUP BY ALL
