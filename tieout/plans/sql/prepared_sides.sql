-- Both prepared sides, once for the whole history (trigger_id is null) and once per trigger.
-- uses: spelled_lines
WITH seen AS (
    SELECT NULL AS trigger_id, * FROM spelled_lines WHERE is_listed
    UNION ALL
    SELECT trigger_id, l.*
    FROM spelled_lines l
    JOIN (SELECT DISTINCT * FROM run_triggers) t ON t.site_id = l.site_id
        AND CAST(triggered_at AS DATE) - day BETWEEN 1 AND 30 AND arrived_at <= triggered_at
    WHERE is_listed
)
SELECT trigger_id, side, site_id, hotel, day, channel, sub_channel, brand,
    coalesce(sum(bookings), 0) AS bookings, coalesce(sum(roomNights), 0) AS roomNights,
    coalesce(sum(revenue), 0) AS revenue
FROM seen
WHERE side = 'warehouse'
GROUP BY trigger_id, side, site_id, hotel, day, channel, sub_channel, brand,
    raw_hotel, raw_channel, raw_sub_channel
UNION ALL
SELECT trigger_id, side, site_id, coalesce(hotel, ''), day, channel, coalesce(sub_channel, ''),
    brand, coalesce(sum(bookings), 0), coalesce(sum(roomNights), 0), coalesce(sum(revenue), 0)
FROM seen
WHERE side = 'feed' AND channel != 'SEO'
GROUP BY ALL
