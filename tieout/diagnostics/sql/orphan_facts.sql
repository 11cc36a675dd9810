WITH orphans AS (
    SELECT 'hotel' AS dimension_name, hotel_key AS missing_id, revenue, fact_date
    FROM property_facts ANTI JOIN hotels USING (hotel_key)
    UNION ALL
    SELECT 'channel', enterprise_channel_id, revenue, fact_date
    FROM property_facts ANTI JOIN channels USING (enterprise_channel_id)
    UNION ALL
    SELECT 'sub_channel', enterprise_sub_channel_id, revenue, fact_date
    FROM property_facts ANTI JOIN sub_channels USING (enterprise_sub_channel_id)
)
SELECT dimension_name, missing_id, count(*) AS num_facts, coalesce(sum(revenue), 0) AS revenue,
    min(fact_date) AS first_day, max(fact_date) AS last_day
FROM orphans
GROUP BY ALL
