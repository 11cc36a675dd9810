-- The comparison of the whole history (trigger_id is null) and that of each trigger.
-- uses: prepared_sides
WITH tagged AS (SELECT *, [trigger_id] AS run FROM prepared_sides)
SELECT site_id, run[1] AS trigger_id, hotel AS hotelCode, CAST(day AS VARCHAR) AS date,
    channel AS channelName, sub_channel AS subChannelName,
    f.brand AS brand_enterprise, coalesce(f.bookings, 0) AS bookings_enterprise,
    coalesce(f.roomNights, 0) AS roomNights_enterprise,
    coalesce(f.revenue, 0) AS revenue_enterprise,
    w.brand AS brand_pm, coalesce(w.bookings, 0) AS bookings_pm,
    coalesce(w.roomNights, 0) AS roomNights_pm, coalesce(w.revenue, 0) AS revenue_pm,
    bookings_enterprise - bookings_pm AS bookings_diff,
    roomNights_enterprise - roomNights_pm AS roomNights_diff,
    revenue_enterprise - revenue_pm AS revenue_diff,
    CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 0.01 AS INT) AS hasDiff
FROM (SELECT * FROM tagged WHERE side = 'feed') f
FULL JOIN (SELECT * FROM tagged WHERE side = 'warehouse') w
    USING (run, site_id, hotel, day, channel, sub_channel)
