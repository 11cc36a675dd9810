-- uses: joined_facts
SELECT site_company_group_id, date, channelName, subChannelName, hotelCode, brand,
    sum(bookings) AS bookings, sum(roomNights) AS roomNights, sum(revenue) AS revenue,
    sum(consumedRevenue) AS consumedRevenue
FROM joined_facts
WHERE in_country AND is_owned
GROUP BY ALL
