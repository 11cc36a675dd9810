-- uses: joined_facts
SELECT site_company_group_id, hotelCode, brand, channelName, subChannelName,
    CASE WHEN isodow(day) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekend,
    sum(bookings) AS bookings, sum(roomNights) AS roomNights, sum(revenue) AS revenue,
    sum(consumedRevenue) AS consumedRevenue
FROM joined_facts
WHERE in_country
GROUP BY ALL
