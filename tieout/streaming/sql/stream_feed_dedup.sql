SELECT * EXCLUDE (received_at), min(received_at) AS first_received_at, count(*) AS num_copies
FROM feed_rows
GROUP BY ALL
