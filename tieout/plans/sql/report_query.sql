-- uses: parsed_feed, request_validation
WITH lines AS (
    SELECT * REPLACE (if(publisher = 'hpa', search_type, placement) AS placement),
        CASE publisher WHEN 'hpa' THEN true_rank_avg_number WHEN 'trivago' THEN pos_avg_number
            ELSE rank_avg_number END AS position
    FROM parsed_feed
    WHERE day IS NOT NULL
)
SELECT request_id,
    if('report_date' IN dimensions, report_date, NULL) AS report_date,
    if('hotel_id' IN dimensions, hotel_id, NULL) AS hotel_id,
    if('hotel_chain' IN dimensions, hotel_chain, NULL) AS hotel_chain,
    if('hotel_country' IN dimensions, hotel_country, NULL) AS hotel_country,
    if('channel' IN dimensions, channel, NULL) AS channel,
    if('placement' IN dimensions, placement, NULL) AS placement,
    if('sub_placement' IN dimensions, sub_placement, NULL) AS sub_placement,
    count(*) AS num_lines,
    sum(transactions_number) FILTER ('transactions' IN fields) AS transactions,
    sum(custom_integer_3_number) FILTER ('custom_integer_3' IN fields) AS custom_integer_3,
    sum(profit_number) FILTER ('profit' IN fields) AS profit,
    sum(custom_decimal_4_number) FILTER ('custom_decimal_4' IN fields) AS custom_decimal_4,
    avg(position) FILTER ('rank_avg' IN fields) AS rank_avg
FROM report_requests
JOIN request_validation USING (request_id)
JOIN lines l USING (site_id, publisher)
WHERE verdict = 'ok' AND l.report_date BETWEEN start_date AND end_date
    AND coalesce(len(filters), 0) = coalesce(len([
        f FOR f IN filters IF (f.operation != '!=') = list_contains(
            if(f.operation = 'in', string_split(f.value, ','), [f.value]),
            CASE f.field WHEN 'report_date' THEN l.report_date WHEN 'hotel_id' THEN l.hotel_id
                WHEN 'hotel_chain' THEN l.hotel_chain WHEN 'hotel_country' THEN l.hotel_country
                WHEN 'channel' THEN l.channel WHEN 'placement' THEN l.placement
                ELSE l.sub_placement END)
    ]), 0)
GROUP BY ALL
