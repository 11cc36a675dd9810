-- uses: parsed_feed
SELECT sub_placement, placement, report_date, hotel_id, hotel_chain,
    sum(transactions_number) AS transactions, sum(profit_number) AS profit,
    sum(custom_decimal_4_number) AS custom_decimal_4,
    sum(custom_integer_3_number) AS custom_integer_3
FROM parsed_feed
WHERE site_id = 136 AND publisher = 'other_publishers'
    AND day BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
    AND hotel_country IN ('US', 'CA') AND channel = 'Advance' AND placement != 'SEO'
GROUP BY ALL
