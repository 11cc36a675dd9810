-- The dated facts whose three dimensions are found, in any country, with raw names.
-- uses: flat_hotels
SELECT f.site_company_group_id, fact_date AS day, CAST(fact_date AS VARCHAR) AS date,
    funding_source AS fundingSource, channel_name AS channelName,
    sub_channel_name AS subChannelName, hotel_code AS hotelCode, hotel_name AS hotelName,
    strMarket, market, brand, country_code, country_code IN ('USA', 'CAN') AS in_country,
    c.site_company_group_id = f.site_company_group_id
        AND s.enterprise_channel_id = f.enterprise_channel_id AS is_owned,
    CAST(transactions AS DECIMAL(28, 6)) AS bookings,
    CAST(room_nights AS DECIMAL(28, 6)) AS roomNights,
    revenue, consumed_revenue AS consumedRevenue, loaded_at
FROM property_facts f
JOIN flat_hotels h ON h.hotel_key = f.hotel_key
JOIN channels c ON c.enterprise_channel_id = f.enterprise_channel_id
JOIN sub_channels s ON s.enterprise_sub_channel_id = f.enterprise_sub_channel_id
WHERE fact_date IS NOT NULL
