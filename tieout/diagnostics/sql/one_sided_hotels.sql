-- uses: reconcile_by_key
WITH lonely AS (
    SELECT site_id, hotelCode, if(sum(fact_lines) = 0, 'feed', 'warehouse') AS side,
        count(*) AS num_keys, sum(revenue_enterprise + revenue_pm) AS revenue
    FROM reconcile_by_key
    WHERE hotelCode != ''
    GROUP BY site_id, hotelCode
    HAVING least(sum(feed_lines), sum(fact_lines)) = 0
)
SELECT site_id, hotelCode, side,
    CASE if(side = 'feed',
        (SELECT bool_or((country_code IN ('USA', 'CAN')) IS TRUE) FROM hotels
            WHERE replace(hotel_code, '-', '') = hotelCode),
        (SELECT bool_or((hotel_country IN ('US', 'CA')) IS TRUE) FROM feed_rows f
            WHERE f.site_id = l.site_id AND replace(hotel_id, '-', '') = hotelCode))
        WHEN true THEN 'no_lines' WHEN false THEN 'other_country' ELSE 'unknown_code'
    END AS reason,
    num_keys, revenue
FROM lonely l
