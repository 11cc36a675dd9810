-- uses: key_lines
WITH days AS (
    SELECT site_id, hotelCode, lag_days, if(side = 'feed', date - lag_days, date) AS day,
        abs(sum(sign * revenue)) AS gap
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag_days FROM key_lines)
    GROUP BY ALL
)
SELECT site_id, hotelCode, lag_days,
    max(if(lag_days = 0, sum(gap), NULL)) OVER (PARTITION BY site_id, hotelCode) AS gap_unshifted,
    sum(gap) AS gap_shifted
FROM days
GROUP BY site_id, hotelCode, lag_days
QUALIFY 2 * gap_shifted < gap_unshifted AND 1 = row_number() OVER (
    PARTITION BY site_id, hotelCode ORDER BY gap_shifted, abs(lag_days), lag_days DESC)
