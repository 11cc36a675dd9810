-- uses: reconcile_by_key
WITH witnesses AS (
    SELECT f.channelName AS feed_channel, f.subChannelName AS feed_sub_channel,
        w.channelName AS warehouse_channel, w.subChannelName AS warehouse_sub_channel,
        count(*) AS num_witnesses
    FROM reconcile_by_key f JOIN reconcile_by_key w USING (site_id, hotelCode, date)
    WHERE f.fact_lines = 0 AND w.feed_lines = 0 AND w.revenue_pm != 0
        AND f.bookings_enterprise = w.bookings_pm AND f.roomNights_enterprise = w.roomNights_pm
        AND f.revenue_enterprise = w.revenue_pm
    GROUP BY ALL
)
SELECT *, num_witnesses / sum(num_witnesses) OVER (PARTITION BY feed_channel, feed_sub_channel)
    AS confidence
FROM witnesses
QUALIFY 1 = row_number() OVER (PARTITION BY feed_channel, feed_sub_channel
    ORDER BY num_witnesses DESC, warehouse_channel, warehouse_sub_channel)
