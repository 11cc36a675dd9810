-- uses: planned_days
WITH RECURSIVE windows AS (
    SELECT site_id, publisher, target_rows, list(day_rows ORDER BY day) AS counts,
        1 AS window_no, 1 AS first_no, 1 AS last_no
    FROM planned_days
    GROUP BY site_id, publisher, target_rows
    UNION ALL
    SELECT site_id, publisher, target_rows, counts, window_no + 1, last_no + 1,
        least(len(counts), last_no + CASE WHEN list_sum(counts[first_no:last_no]) = 0 THEN 4
            ELSE 1 + least(30,
                (last_no - first_no + 1) * target_rows // list_sum(counts[first_no:last_no])) END)
    FROM windows
    WHERE last_no < len(counts)
)
SELECT site_id, publisher, target_rows, window_no,
    DATE '2024-01-01' + first_no - 1 AS window_start, DATE '2024-01-01' + last_no - 1 AS window_end,
    CAST(list_sum(counts[first_no:last_no]) AS BIGINT) AS num_rows
FROM windows
