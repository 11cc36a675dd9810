WITH checked AS (
    SELECT *,
        ['report_date', 'hotel_id', 'hotel_chain', 'hotel_country', 'channel', 'placement',
            'sub_placement'] AS known_dimensions,
        ['transactions', 'custom_integer_3', 'profit', 'custom_decimal_4', 'rank_avg']
            AS known_fields,
        [day FOR day IN [start_date, end_date] IF regexp_full_match(day, '\d{4}-\d\d-\d\d')
            AND TRY_CAST(day AS DATE) >= DATE '0001-01-01'] AS days
    FROM report_requests
)
SELECT request_id,
    CASE
        WHEN site_id IS NULL OR publisher IS NULL THEN 'no_target'
        WHEN len(days) < 2 OR start_date > end_date THEN 'bad_dates'
        WHEN coalesce(len(fields), 0) = 0
            OR len([f FOR f IN fields IF f IN known_fields]) < len(fields) THEN 'bad_fields'
        WHEN len([d FOR d IN dimensions IF d IN known_dimensions]) < len(dimensions)
            THEN 'bad_dimensions'
        WHEN len([f FOR f IN filters IF f.field IN known_dimensions
            AND f.operation IN ('in', '=', '!=') AND f.value IS NOT NULL AND f.or_group = 'AND'
        ]) < len(filters) THEN 'bad_filter'
        ELSE 'ok'
    END AS verdict
FROM checked
