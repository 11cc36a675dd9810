-- uses: reconcile_all_sites
SELECT s.site_id, site_company_group_id, count(hasDiff) AS num_records,
    count(*) FILTER (hasDiff = 1) AS num_mismatches, num_mismatches = 0 AS is_full_match,
    if(is_full_match, 'Success', 'Failure') AS status
FROM sites s
LEFT JOIN reconcile_all_sites c
    ON c.site_id = s.site_id AND date BETWEEN '2024-01-31' AND '2024-02-29'
GROUP BY s.site_id, site_company_group_id
