-- uses: keys_per_run
WITH changes AS (
    SELECT *, [bookings_enterprise, roomNights_enterprise, revenue_enterprise,
        bookings_pm, roomNights_pm, revenue_pm] AS figures
    FROM keys_per_run
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (
        PARTITION BY site_id, hotelCode, date, channelName, subChannelName ORDER BY triggered_at)
)
SELECT site_id, hotelCode, date, channelName, subChannelName,
    CAST(row_number() OVER history AS INT) AS version_no, triggered_at AS valid_from,
    lead(triggered_at) OVER history AS valid_to, COLUMNS('_(enterprise|pm|diff)$'), hasDiff
FROM changes
WINDOW history AS (
    PARTITION BY site_id, hotelCode, date, channelName, subChannelName ORDER BY triggered_at)
