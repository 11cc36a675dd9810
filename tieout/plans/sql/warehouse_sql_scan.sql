-- uses: warehouse_daily_agg
SELECT *
FROM warehouse_daily_agg
WHERE site_company_group_id IN (SELECT site_company_group_id FROM sites)
    AND date BETWEEN '2024-01-31' AND '2024-02-29'
