-- Every key as every run of its site saw it.
-- uses: key_lines
SELECT site_id, hotelCode, date, channelName, subChannelName, triggered_at,
    sum(if(sign = 1, bookings, 0)) AS bookings_enterprise,
    sum(if(sign = 1, roomNights, 0)) AS roomNights_enterprise,
    sum(if(sign = 1, revenue, 0)) AS revenue_enterprise,
    sum(if(sign = -1, bookings, 0)) AS bookings_pm,
    sum(if(sign = -1, roomNights, 0)) AS roomNights_pm,
    sum(if(sign = -1, revenue, 0)) AS revenue_pm,
    bookings_enterprise - bookings_pm AS bookings_diff,
    roomNights_enterprise - roomNights_pm AS roomNights_diff,
    revenue_enterprise - revenue_pm AS revenue_diff,
    CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 0.01 AS INT) AS hasDiff
FROM key_lines JOIN (SELECT DISTINCT site_id, triggered_at FROM run_triggers) USING (site_id)
WHERE arrived_at <= triggered_at AND CAST(triggered_at AS DATE) - date BETWEEN 1 AND 30
GROUP BY site_id, hotelCode, date, channelName, subChannelName, triggered_at
