-- uses: flat_hotels
WITH RECURSIVE links AS (
    SELECT unnest([code, former]) AS one, unnest([former, code]) AS other
    FROM (SELECT replace(hotel_code, '-', '') AS code, replace(formerCode, '-', '') AS former
        FROM flat_hotels)
), reachable AS (
    SELECT one AS hotelCode, one AS member FROM links WHERE one != ''
    UNION
    SELECT hotelCode, other FROM reachable JOIN links ON one = member WHERE other != ''
)
SELECT hotelCode, min(member) AS family_code, count(DISTINCT member) AS family_size
FROM reachable
GROUP BY ALL
