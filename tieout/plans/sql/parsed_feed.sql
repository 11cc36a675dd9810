-- The feed with its valid day and its numbers beside the raw text.
SELECT *,
    CASE WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') AND report_date >= '0001'
        THEN TRY_CAST(report_date AS DATE) END AS day,
    CASE WHEN regexp_full_match(COLUMNS('^(transactions|profit|custom_.*|.*_avg)$'),
            '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        THEN TRY_CAST(COLUMNS('^(transactions|profit|custom_.*|.*_avg)$') AS DECIMAL(28, 6))
    END AS "\1_number"
FROM feed_rows
