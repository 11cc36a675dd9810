-- uses: key_lines
WITH runs AS (
    SELECT site_id, hotelCode, date, channelName, subChannelName, run,
        [sum(sign * bookings), sum(sign * roomNights), sum(sign * revenue)] AS differences,
        list_max([abs(d) FOR d IN differences]) >= 0.01 AS mismatches
    FROM key_lines
    JOIN (VALUES ('old', TIMESTAMP '2024-02-26 06:00:00'), ('new', TIMESTAMP '2024-03-04 06:00:00'))
        moments(run, run_at) ON arrived_at <= run_at
    WHERE date BETWEEN '2024-02-03' AND '2024-02-25'
    GROUP BY site_id, hotelCode, date, channelName, subChannelName, run
)
SELECT site_id, hotelCode, date, channelName, subChannelName,
    CASE WHEN o.mismatches IS NOT TRUE THEN 'opened' WHEN NOT n.mismatches THEN 'resolved'
        WHEN o.differences != n.differences THEN 'changed' ELSE 'standing' END AS outcome,
    o.differences[3] AS old_revenue_diff, n.differences[3] AS new_revenue_diff
FROM (SELECT * FROM runs WHERE run = 'new') n
LEFT JOIN (SELECT * FROM runs WHERE run = 'old') o
    USING (site_id, hotelCode, date, channelName, subChannelName)
WHERE o.mismatches OR n.mismatches
