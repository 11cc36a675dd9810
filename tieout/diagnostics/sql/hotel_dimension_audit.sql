-- uses: flat_hotels
SELECT hotel_key, replace(hotel_code, '-', '') AS hotelCode,
    nullif(count(hotel_code) OVER (PARTITION BY hotelCode), 0) AS keys_with_code,
    brand, market, strMarket,
    CASE
        WHEN hotel_attributes IS NULL THEN 'no_attributes'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN coalesce(json_type(document, '$.enterprise.brand'), 'NULL') = 'NULL' THEN 'absent'
        WHEN json_type(document, '$.enterprise.brand') IN ('OBJECT', 'ARRAY') THEN 'not_scalar'
        ELSE 'ok'
    END AS brand_state
FROM flat_hotels
