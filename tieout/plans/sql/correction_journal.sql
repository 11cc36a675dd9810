-- uses: reconcile_by_key
WITH named AS (
    SELECT k.*, site_company_group_id,
        (SELECT min(hotel_key) FROM hotels
            WHERE country_code IN ('USA', 'CAN')
                AND replace(hotel_code, '-', '') = nullif(k.hotelCode, '')) AS hotel_key,
        (SELECT min(enterprise_channel_id) FROM channels c
            WHERE c.site_company_group_id = s.site_company_group_id
                AND upper(replace(channel_name, 'ß', 'ss')) = nullif(k.channelName, '')
        ) AS channel_id
    FROM reconcile_by_key k JOIN sites s USING (site_id)
    WHERE hasDiff = 1
), placed AS (
    SELECT *, (SELECT min(enterprise_sub_channel_id) FROM sub_channels
        WHERE enterprise_channel_id = channel_id AND nullif(subChannelName, '') = replace(
            replace(upper(replace(sub_channel_name, 'ß', 'ss')), 'BRAND + PROP', 'BRAND+PROP'),
            'COREBRAND', 'CORE BRAND')) AS sub_channel_id
    FROM named
)
SELECT site_id, hotelCode, date, channelName, subChannelName, site_company_group_id, hotel_key,
    channel_id AS enterprise_channel_id, sub_channel_id AS enterprise_sub_channel_id,
    bookings_diff AS transactions, roomNights_diff AS room_nights, revenue_diff AS revenue,
    CASE
        WHEN site_company_group_id IN (
            SELECT site_company_group_id FROM sites GROUP BY ALL HAVING count(*) > 1)
            THEN 'shared_group'
        WHEN hotel_key IS NULL THEN 'no_hotel'
        WHEN channel_id IS NULL THEN 'no_channel'
        WHEN sub_channel_id IS NULL THEN 'no_sub_channel'
        WHEN (TRY_CAST(bookings_diff AS BIGINT) = bookings_diff
            AND TRY_CAST(roomNights_diff AS BIGINT) = roomNights_diff
            AND TRY_CAST(revenue_diff AS DECIMAL(28, 6)) = revenue_diff) IS NOT TRUE
            THEN 'bad_amount'
        ELSE 'booked'
    END AS status
FROM placed
