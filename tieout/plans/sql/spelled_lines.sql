-- The lines in scope on both sides, SEO and unlisted feed sites included, raw and cleaned.
-- uses: parsed_feed, joined_facts
WITH raw AS (
    SELECT 'feed' AS side, site_id, day, hotel_id AS raw_hotel, placement AS raw_channel,
        sub_placement AS raw_sub_channel, coalesce(hotel_chain, '') AS brand,
        transactions_number AS bookings, custom_integer_3_number AS roomNights,
        profit_number AS revenue, custom_decimal_4_number AS consumedRevenue,
        received_at AS arrived_at
    FROM parsed_feed
    WHERE publisher = 'other_publishers' AND hotel_country IN ('US', 'CA')
        AND channel = 'Advance' AND placement IS NOT NULL AND day IS NOT NULL
    UNION ALL
    SELECT 'warehouse', site_id, day, hotelCode, channelName, subChannelName, brand,
        bookings, roomNights, revenue, consumedRevenue, loaded_at
    FROM joined_facts JOIN sites USING (site_company_group_id)
    WHERE in_country
)
SELECT *, site_id IN (SELECT site_id FROM sites) AS is_listed,
    replace(raw_hotel, '-', '') AS hotel,
    upper(replace(raw_channel, 'ß', 'ss')) AS channel,
    replace(replace(upper(replace(raw_sub_channel, 'ß', 'ss')), 'BRAND + PROP', 'BRAND+PROP'),
        'COREBRAND', 'CORE BRAND') AS sub_channel
FROM raw
