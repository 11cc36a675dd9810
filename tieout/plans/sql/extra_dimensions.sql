-- uses: joined_facts
SELECT site_company_group_id, date, fundingSource, channelName, subChannelName, hotelCode,
    hotelName, strMarket, market, brand,
    sum(bookings) AS bookings, sum(roomNights) AS roomNights, sum(revenue) AS revenue,
    sum(consumedRevenue) AS consumedRevenue
FROM joined_facts
WHERE in_country
GROUP BY ALL
