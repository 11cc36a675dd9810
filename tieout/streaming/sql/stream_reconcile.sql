-- uses: reconcile_by_key
SELECT k.*, max(arrived_at) AS last_arrival_at
FROM reconcile_by_key k JOIN key_lines USING (site_id, hotelCode, date, channelName, subChannelName)
GROUP BY ALL
