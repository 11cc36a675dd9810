-- uses: planned_days
WITH buckets AS (
    SELECT *, (sum(day_rows) OVER (PARTITION BY site_id, publisher, target_rows ORDER BY day)
        - day_rows) // target_rows AS bucket
    FROM planned_days
), parts AS (
    SELECT *, (row_number() OVER (
        PARTITION BY site_id, publisher, target_rows, bucket ORDER BY day) - 1) // 31 AS part
    FROM buckets
)
SELECT site_id, publisher, target_rows,
    CAST(row_number() OVER (PARTITION BY site_id, publisher, target_rows ORDER BY min(day)) AS INT)
        AS window_no,
    min(day) AS window_start, max(day) AS window_end, CAST(sum(day_rows) AS BIGINT) AS num_rows
FROM parts
GROUP BY site_id, publisher, target_rows, bucket, part
