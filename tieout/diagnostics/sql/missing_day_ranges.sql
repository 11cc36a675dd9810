-- uses: key_lines
WITH days AS (
    SELECT site_id, channelName, date, if(min(side) = 'feed', 'warehouse', 'feed') AS missing_side,
        count(*) AS num_lines, sum(revenue) AS revenue
    FROM key_lines
    GROUP BY site_id, channelName, date
    HAVING count(DISTINCT side) = 1
), runs AS (
    SELECT *, date - CAST(row_number() OVER (
        PARTITION BY site_id, channelName, missing_side ORDER BY date) AS INT) AS run
    FROM days
)
SELECT site_id, channelName, min(date) AS first_day, max(date) AS last_day, missing_side,
    CAST(count(*) AS INT) AS num_days, CAST(sum(num_lines) AS BIGINT) AS other_lines,
    sum(revenue) AS other_revenue
FROM runs
GROUP BY site_id, channelName, missing_side, run
