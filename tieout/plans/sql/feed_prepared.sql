-- uses: stream_feed_totals
SELECT * EXCLUDE (site_id, num_lines, last_received_at)
FROM stream_feed_totals
WHERE site_id = 136 AND date BETWEEN '2024-01-31' AND '2024-02-29'
