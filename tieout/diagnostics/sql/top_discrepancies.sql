-- uses: reconcile_by_key
SELECT site_id, date,
    CAST(row_number() OVER (PARTITION BY site_id, date
        ORDER BY abs(revenue_diff) DESC, hotelCode, channelName, subChannelName) AS INT) diff_rank,
    hotelCode, channelName, subChannelName, bookings_diff, roomNights_diff, revenue_diff,
    count(*) OVER (PARTITION BY site_id, date) AS num_mismatches
FROM reconcile_by_key
WHERE hasDiff = 1
QUALIFY diff_rank <= 10
