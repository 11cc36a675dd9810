-- uses: parsed_feed
WITH cells AS (
    SELECT site_id, publisher, report_date, hotel_id, received_at,
        unnest(['report_date', 'hotel_id', 'sub_placement', 'transactions', 'custom_integer_3',
            'profit', 'custom_decimal_4']) AS column_name,
        unnest([report_date, hotel_id, sub_placement, transactions, custom_integer_3, profit,
            custom_decimal_4]) AS raw_value,
        unnest([day IS NULL, false, false, transactions_number IS NULL,
            custom_integer_3_number IS NULL, profit_number IS NULL,
            custom_decimal_4_number IS NULL]) AS is_unreadable
    FROM parsed_feed
)
SELECT * EXCLUDE (is_unreadable),
    CASE WHEN coalesce(raw_value, '') = '' THEN 'missing'
        WHEN column_name = 'report_date' THEN 'bad_date' ELSE 'bad_number' END AS problem
FROM cells
WHERE is_unreadable OR problem = 'missing'
