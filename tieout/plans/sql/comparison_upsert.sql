-- uses: reconcile_by_key
WITH dealt AS (
    SELECT *, CASE WHEN arrived_at < '2024-02-01' THEN 1 WHEN arrived_at < '2024-02-15' THEN 2
        WHEN arrived_at < '2024-03-01' THEN 3 ELSE 4 END AS load_no
    FROM key_lines
)
SELECT k.*, min(load_no) AS first_load, max(load_no) AS last_load
FROM reconcile_by_key k JOIN dealt USING (site_id, hotelCode, date, channelName, subChannelName)
GROUP BY ALL
