-- uses: key_lines
WITH commonest AS (
    SELECT side, site_id, hotelCode, brand, count(*) AS num_lines
    FROM key_lines
    WHERE hotelCode != '' AND brand != ''
    GROUP BY side, site_id, hotelCode, brand
    QUALIFY 1 = row_number() OVER (
        PARTITION BY side, site_id, hotelCode ORDER BY num_lines DESC, brand)
)
SELECT site_id, hotelCode, f.brand AS brand_enterprise, w.brand AS brand_pm,
    f.num_lines AS feed_lines, w.num_lines AS fact_lines
FROM commonest f JOIN commonest w USING (site_id, hotelCode)
WHERE f.side = 'feed' AND w.side = 'warehouse' AND f.brand != w.brand
