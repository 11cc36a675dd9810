-- uses: envelope_decode, kept_responses
SELECT response_id, request_id, window_start, window_end,
    CASE
        WHEN (regexp_full_match(d.cell, '\d{4}-\d\d-\d\d')
            AND TRY_CAST(d.cell AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN d.cell < CAST(window_start AS VARCHAR) THEN 'before_window'
        WHEN d.cell > CAST(window_end AS VARCHAR) THEN 'after_window'
    END AS problem,
    count(*) AS num_rows,
    coalesce(sum(TRY_CAST(p.cell AS DECIMAL(28, 6))) FILTER (
        regexp_full_match(p.cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')), 0) AS profit
FROM (SELECT * FROM envelope_decode WHERE header = 'report_date') d
LEFT JOIN (SELECT * FROM envelope_decode WHERE header = 'profit') p USING (response_id, row_no)
JOIN kept_responses USING (response_id)
JOIN report_requests USING (request_id)
WHERE problem IS NOT NULL
GROUP BY ALL
