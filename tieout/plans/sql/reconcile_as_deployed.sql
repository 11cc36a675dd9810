-- uses: spelled_lines
WITH lines AS (
    SELECT * REPLACE (
        replace(regexp_replace(upper(replace(raw_sub_channel, 'ß', 'ss')), 'BRAND {2,}PROP',
            'BRAND+PROP', 'g'), 'COREBRAND', 'CORE BRAND') AS sub_channel)
    FROM spelled_lines
    WHERE is_listed
), feed AS (
    SELECT site_id, coalesce(hotel, '') AS hotel, day, channel,
        coalesce(sub_channel, '') AS sub_channel, brand,
        [sum(bookings), sum(roomNights), sum(revenue)]::VARCHAR[]::DOUBLE[] AS amounts
    FROM lines
    WHERE side = 'feed' AND channel != 'SEO'
    GROUP BY ALL
), warehouse AS (
    SELECT site_id, hotel, day, channel, sub_channel, brand,
        [sum(bookings), sum(roomNights), sum(revenue)]::VARCHAR[]::DOUBLE[] AS amounts
    FROM lines
    WHERE side = 'warehouse'
    GROUP BY site_id, hotel, day, channel, sub_channel, brand,
        raw_hotel, raw_channel, raw_sub_channel
)
SELECT site_id, hotel AS hotelCode, CAST(day AS VARCHAR) AS date, channel AS channelName,
    sub_channel AS subChannelName,
    f.brand AS brand_enterprise, coalesce(f.amounts[1], 0) AS bookings_enterprise,
    coalesce(f.amounts[2], 0) AS roomNights_enterprise,
    coalesce(f.amounts[3], 0) AS revenue_enterprise,
    w.brand AS brand_pm, coalesce(w.amounts[1], 0) AS bookings_pm,
    coalesce(w.amounts[2], 0) AS roomNights_pm, coalesce(w.amounts[3], 0) AS revenue_pm,
    bookings_enterprise - bookings_pm AS bookings_diff,
    roomNights_enterprise - roomNights_pm AS roomNights_diff,
    revenue_enterprise - revenue_pm AS revenue_diff,
    CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 1e-2 AS INT) AS hasDiff
FROM feed f
FULL JOIN warehouse w USING (site_id, hotel, day, channel, sub_channel)
