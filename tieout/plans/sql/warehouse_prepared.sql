-- uses: warehouse_daily_agg
SELECT date, upper(replace(channelName, 'ß', 'ss')) AS channelName,
    replace(replace(upper(replace(subChannelName, 'ß', 'ss')), 'BRAND + PROP', 'BRAND+PROP'),
        'COREBRAND', 'CORE BRAND') AS subChannelName,
    replace(hotelCode, '-', '') AS hotelCode, brand, bookings, roomNights, revenue, consumedRevenue
FROM warehouse_daily_agg
WHERE site_company_group_id = 28 AND date BETWEEN '2024-01-31' AND '2024-02-29'
