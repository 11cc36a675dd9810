-- uses: parsed_feed, adaptive_date_windows
SELECT site_id, publisher, target_rows, window_no, window_start, window_end, report_date, hotel_id,
    hotel_chain, if(publisher = 'hpa', search_type, placement) AS placement, sub_placement,
    sum(transactions_number) AS transactions, sum(profit_number) AS profit,
    sum(custom_decimal_4_number) AS custom_decimal_4,
    sum(custom_integer_3_number) AS custom_integer_3
FROM parsed_feed JOIN adaptive_date_windows USING (site_id, publisher)
WHERE day BETWEEN window_start AND window_end
GROUP BY ALL
