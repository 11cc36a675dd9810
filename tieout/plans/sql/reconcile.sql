-- uses: feed_prepared, warehouse_prepared
SELECT hotelCode, date, channelName, subChannelName,
    f.brand AS brand_enterprise, coalesce(f.bookings, 0) AS bookings_enterprise,
    coalesce(f.roomNights, 0) AS roomNights_enterprise,
    coalesce(f.revenue, 0) AS revenue_enterprise,
    w.brand AS brand_pm, coalesce(w.bookings, 0) AS bookings_pm,
    coalesce(w.roomNights, 0) AS roomNights_pm, coalesce(w.revenue, 0) AS revenue_pm,
    bookings_enterprise - bookings_pm AS bookings_diff,
    roomNights_enterprise - roomNights_pm AS roomNights_diff,
    revenue_enterprise - revenue_pm AS revenue_diff,
    CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 0.01 AS INT) AS hasDiff
FROM feed_prepared f
FULL JOIN warehouse_prepared w USING (hotelCode, date, channelName, subChannelName)
