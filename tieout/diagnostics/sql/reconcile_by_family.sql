-- uses: reconcile_by_key, hotel_code_families
WITH merged AS (
    SELECT site_id, coalesce(family_code, hotelCode) AS family_code, date, channelName,
        subChannelName, count(*) AS num_codes, count(*) FILTER (hasDiff = 1) AS mismatches_before,
        sum(bookings_diff) AS bookings_diff, sum(roomNights_diff) AS roomNights_diff,
        sum(revenue_diff) AS revenue_diff
    FROM reconcile_by_key LEFT JOIN hotel_code_families USING (hotelCode)
    GROUP BY ALL
)
SELECT *, CAST(greatest(@bookings_diff, @roomNights_diff, @revenue_diff) >= 0.01 AS INT) AS hasDiff
FROM merged
