-- uses: joined_facts
SELECT site_company_group_id, date, min(f.channelName) AS channelName,
    min(f.subChannelName) AS subChannelName, min(f.hotelCode) AS hotelCode, min(f.brand) AS brand,
    sum(bookings) AS bookings, sum(roomNights) AS roomNights, sum(revenue) AS revenue,
    sum(consumedRevenue) AS consumedRevenue
FROM joined_facts f
WHERE upper(rtrim(country_code, ' ')) IN ('USA', 'CAN')
GROUP BY site_company_group_id, date, [
    upper(replace(rtrim(name, ' '), 'ß', 'ss'))
    FOR name IN [f.channelName, f.subChannelName, f.hotelCode, f.brand]]
