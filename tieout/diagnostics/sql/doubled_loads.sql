SELECT site_company_group_id, enterprise_channel_id, fact_date, count(*) AS distinct_facts,
    count(*) FILTER (copies > 1) AS repeated_facts,
    coalesce(sum(all_revenue - revenue), 0) AS extra_revenue
FROM (
    SELECT * EXCLUDE (loaded_at), count(*) AS copies, sum(revenue) AS all_revenue
    FROM property_facts
    GROUP BY ALL
)
WHERE fact_date IS NOT NULL
GROUP BY ALL
HAVING repeated_facts >= 3 AND repeated_facts >= 0.9 * distinct_facts
