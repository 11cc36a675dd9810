-- uses: joined_facts
SELECT site_company_group_id, date, channelName, subChannelName, hotelCode, brand,
    bookings, roomNights, revenue, consumedRevenue
FROM joined_facts
WHERE in_country
