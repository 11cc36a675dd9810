-- uses: parsed_feed
SELECT 'feed' AS side,
    CASE
        WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 'site'
        WHEN publisher != 'other_publishers' THEN 'publisher'
        WHEN day IS NULL THEN 'date'
        WHEN (hotel_country IN ('US', 'CA')) IS NOT TRUE THEN 'country'
        WHEN channel IS DISTINCT FROM 'Advance' THEN 'programme'
        WHEN placement IS NULL THEN 'no_placement'
        WHEN upper(placement) = 'SEO' THEN 'seo'
        ELSE 'compared'
    END AS reason,
    count(*) AS num_rows, coalesce(sum(profit_number), 0) AS revenue
FROM parsed_feed
GROUP BY ALL
UNION ALL
SELECT 'warehouse',
    CASE
        WHEN (f.site_company_group_id IN (SELECT site_company_group_id FROM sites)) IS NOT TRUE
            THEN 'site'
        WHEN fact_date IS NULL THEN 'date'
        WHEN h.hotel_key IS NULL THEN 'no_hotel'
        WHEN c.enterprise_channel_id IS NULL THEN 'no_channel'
        WHEN s.enterprise_sub_channel_id IS NULL THEN 'no_sub_channel'
        WHEN (country_code IN ('USA', 'CAN')) IS NOT TRUE THEN 'country'
        WHEN upper(channel_name) = 'SEO' THEN 'seo'
        ELSE 'compared'
    END,
    count(*), coalesce(sum(revenue), 0)
FROM property_facts f
LEFT JOIN hotels h ON h.hotel_key = f.hotel_key
LEFT JOIN channels c ON c.enterprise_channel_id = f.enterprise_channel_id
LEFT JOIN sub_channels s ON s.enterprise_sub_channel_id = f.enterprise_sub_channel_id
GROUP BY ALL
