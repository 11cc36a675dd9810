-- uses: parsed_feed
SELECT site_id, publisher, window_start, window_end, hotel_id,
    if(publisher = 'hpa', search_type, placement) AS placement,
    sum(transactions_number) AS transactions, sum(profit_number) AS profit
FROM parsed_feed
JOIN (VALUES
    (DATE '2024-01-01', DATE '2024-01-31'),
    (DATE '2024-02-01', DATE '2024-03-02'),
    (DATE '2024-03-03', DATE '2024-03-03')
) windows(window_start, window_end) ON day BETWEEN window_start AND window_end
GROUP BY ALL
