-- uses: kept_responses, decoded_cells, field_alias_inbound
SELECT response_id, CAST(row_no AS INT) AS row_no, request_id, site_id, publisher,
    arg_max_null(cell, header_no) FILTER (caller_name = 'report_date') AS report_date,
    arg_max_null(cell, header_no) FILTER (caller_name = 'hotel_id') AS hotel_id,
    arg_max_null(cell, header_no) FILTER (caller_name = 'hotel_chain') AS hotel_chain,
    arg_max_null(cell, header_no) FILTER (caller_name = 'placement') AS placement,
    arg_max_null(cell, header_no) FILTER (caller_name = 'sub_placement') AS sub_placement,
    arg_max_null(cell, header_no) FILTER (caller_name = 'transactions') AS transactions,
    arg_max_null(cell, header_no) FILTER (caller_name = 'custom_integer_3') AS custom_integer_3,
    arg_max_null(cell, header_no) FILTER (caller_name = 'profit') AS profit,
    arg_max_null(cell, header_no) FILTER (caller_name = 'custom_decimal_4') AS custom_decimal_4,
    arg_max_null(cell, header_no) FILTER (caller_name = 'rank_avg') AS rank_avg
FROM (SELECT response_id, request_id, unnest(range(num_rows)) AS row_no FROM kept_responses)
JOIN report_requests USING (request_id)
LEFT JOIN decoded_cells USING (response_id, row_no)
LEFT JOIN field_alias_inbound USING (response_id, header_no)
GROUP BY ALL
