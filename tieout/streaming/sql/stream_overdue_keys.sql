-- uses: key_lines
WITH firsts AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, side, min(arrived_at) AS seen_at
    FROM key_lines
    GROUP BY ALL
)
SELECT site_id, hotelCode, date, channelName, subChannelName, arg_min(side, seen_at) AS first_side,
    min(seen_at) AS first_seen_at, if(count(*) = 2, max(seen_at), NULL) AS counterpart_at
FROM firsts
GROUP BY ALL
HAVING counterpart_at IS NULL OR counterpart_at > first_seen_at + INTERVAL 48 HOURS
