-- uses: response_ingest, prepared_sides
WITH lines AS (
    SELECT site_id, coalesce(replace(hotel_id, '-', ''), '') AS hotel,
        TRY_CAST(report_date AS DATE) AS day,
        coalesce(upper(replace(placement, 'ß', 'ss')), '') AS channel,
        coalesce(replace(replace(upper(replace(sub_placement, 'ß', 'ss')), 'BRAND + PROP',
            'BRAND+PROP'), 'COREBRAND', 'CORE BRAND'), '') AS sub_channel,
        coalesce(hotel_chain, '') AS brand,
        [
            CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(cell AS DECIMAL(28, 6)) END
            FOR cell IN [transactions, custom_integer_3, profit]
        ] AS amounts
    FROM response_ingest SEMI JOIN sites USING (site_id)
    WHERE publisher = 'other_publishers' AND regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
), feed AS (
    SELECT site_id, hotel, day, channel, sub_channel, brand, sum(amounts[1]) AS bookings,
        sum(amounts[2]) AS roomNights, sum(amounts[3]) AS revenue
    FROM lines
    WHERE channel != 'SEO'
    GROUP BY ALL
)
SELECT site_id, hotel AS hotelCode, CAST(day AS VARCHAR) AS date, channel AS channelName,
    sub_channel AS subChannelName,
    f.brand AS brand_enterprise, coalesce(f.bookings, 0) AS bookings_enterprise,
    coalesce(f.roomNights, 0) AS roomNights_enterprise,
    coalesce(f.revenue, 0) AS revenue_enterprise,
    w.brand AS brand_pm, coalesce(w.bookings, 0) AS bookings_pm,
    coalesce(w.roomNights, 0) AS roomNights_pm, coalesce(w.revenue, 0) AS revenue_pm,
    bookings_enterprise - bookings_pm AS bookings_diff,
    roomNights_enterprise - roomNights_pm AS roomNights_diff,
    revenue_enterprise - revenue_pm AS revenue_diff,
    CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 0.01 AS INT) AS hasDiff
FROM feed f
FULL JOIN (SELECT * FROM prepared_sides WHERE side = 'warehouse' AND trigger_id IS NULL) w
    USING (site_id, hotel, day, channel, sub_channel)
WHERE day BETWEEN DATE '2024-01-31' AND DATE '2024-02-29'
