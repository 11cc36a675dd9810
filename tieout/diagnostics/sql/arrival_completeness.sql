-- uses: key_lines
SELECT site_id, side, channelName, CAST(CAST(arrived_at AS DATE) - date AS INT) AS lag_days,
    count(*) AS num_lines, sum(revenue) AS revenue,
    sum(count(*)) OVER (PARTITION BY site_id, side, channelName ORDER BY lag_days)
        / sum(count(*)) OVER (PARTITION BY site_id, side, channelName) AS share_arrived,
    lag_days > 30 AS beyond_window
FROM key_lines
GROUP BY site_id, side, channelName, lag_days
