-- uses: key_lines
WITH spellings AS (
    SELECT site_id, sign, unnest(['hotelCode', 'channelName', 'subChannelName']) AS key_column,
        unnest([raw_hotel, raw_channel, raw_sub_channel]) AS raw_value,
        unnest([hotelCode, channelName, subChannelName]) AS clean_value
    FROM key_lines
)
SELECT site_id, key_column, raw_value, clean_value,
    count(*) FILTER (sign = 1) AS feed_lines, count(*) FILTER (sign = -1) AS fact_lines
FROM spellings
GROUP BY site_id, key_column, raw_value, clean_value
QUALIFY count(*) OVER (PARTITION BY site_id, key_column, clean_value) > 1
