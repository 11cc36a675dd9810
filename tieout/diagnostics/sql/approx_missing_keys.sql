-- uses: reconcile_by_key
SELECT site_id, hotelCode, date, channelName, subChannelName,
    if(feed_lines = 0, 'feed', 'warehouse') AS missing_side, feed_lines + fact_lines AS num_lines,
    revenue_enterprise + revenue_pm AS revenue
FROM reconcile_by_key
WHERE least(feed_lines, fact_lines) = 0
