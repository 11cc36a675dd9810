-- Each hotel with the scalars of its JSON attributes.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(hotel_attributes) THEN hotel_attributes END AS document
    FROM hotels
), scalars AS (
    SELECT *, [
        CASE WHEN json_type(document, '$.enterprise.' || name) NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(document, '$.enterprise.' || name) ELSE '' END
        FOR name IN ['brand', 'market', 'strMarket', 'formerCode']
    ] AS found
    FROM parsed
)
SELECT * EXCLUDE (found),
    found[1] AS brand, found[2] AS market, found[3] AS strMarket, found[4] AS formerCode
FROM scalars
