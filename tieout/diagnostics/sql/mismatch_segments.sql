-- uses: reconcile_by_key
WITH branded AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, hasDiff,
        coalesce(min(nullif(brand, '')), '') AS brand
    FROM reconcile_by_key
    JOIN key_lines USING (site_id, hotelCode, date, channelName, subChannelName)
    GROUP BY ALL
), segments AS (
    SELECT site_id, brand, channelName, subChannelName, date, count(*) AS num_keys,
        count(*) FILTER (hasDiff = 1) AS num_mismatches,
        bit_count(grouping(brand, channelName, subChannelName, date)) AS num_free
    FROM branded
    GROUP BY site_id, CUBE (brand, channelName, subChannelName, date)
)
SELECT s.* EXCLUDE (num_free),
    (s.num_mismatches * whole.num_keys) / (s.num_keys * whole.num_mismatches) AS lift
FROM segments s JOIN segments whole ON whole.site_id = s.site_id AND whole.num_free = 4
WHERE s.num_free BETWEEN 1 AND 3 AND s.num_mismatches >= 10
    AND 2 * s.num_mismatches * whole.num_keys >= 3 * s.num_keys * whole.num_mismatches
