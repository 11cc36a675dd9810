-- The number of feed rows on each day of each fetch plan.
WITH days AS (
    SELECT *, DATE '2024-01-01' + CAST(unnest(range(63)) AS INT) AS day
    FROM (SELECT DISTINCT site_id, publisher FROM feed_rows)
), counted AS (
    SELECT d.site_id, d.publisher, day, count(report_date) AS day_rows
    FROM days d
    LEFT JOIN feed_rows f ON f.site_id = d.site_id AND f.publisher = d.publisher
        AND report_date = CAST(day AS VARCHAR)
    GROUP BY ALL
)
SELECT *, unnest([100000, 1000]) AS target_rows FROM counted
