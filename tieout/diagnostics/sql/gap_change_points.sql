-- uses: reconcile_by_key
WITH days AS (
    SELECT site_id, hotelCode, date, bool_or(hasDiff = 1) AS is_bad
    FROM reconcile_by_key
    GROUP BY ALL
), splits AS (
    SELECT site_id, hotelCode, d.date AS change_day,
        count(*) FILTER (e.date < d.date) AS n1, count(*) FILTER (e.date >= d.date) AS n2,
        count(*) FILTER (e.date < d.date AND e.is_bad) AS k1,
        count(*) FILTER (e.date >= d.date AND e.is_bad) AS k2
    FROM days d JOIN days e USING (site_id, hotelCode)
    GROUP BY ALL
    HAVING least(n1, n2) >= 5
)
SELECT site_id, hotelCode, change_day, k1 / n1 AS rate_before, k2 / n2 AS rate_after,
    (n1 * k2 - n2 * k1) ** 2 / (n1 * n2 * (n1 + n2)) AS score
FROM splits
QUALIFY score >= 2
    AND 1 = row_number() OVER (PARTITION BY site_id, hotelCode ORDER BY score DESC, change_day)
