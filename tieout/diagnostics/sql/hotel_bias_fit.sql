-- uses: reconcile_by_key
SELECT site_id, hotelCode, count(*) AS num_keys, sum(x * y) / sum(x * x) AS slope,
    median(y / x) AS median_ratio, sum(x * y) ** 2 / (sum(x * x) * sum(y * y)) AS fit
FROM (SELECT *, revenue_pm::DOUBLE AS x, revenue_enterprise::DOUBLE AS y FROM reconcile_by_key)
WHERE x > 0 AND y > 0
GROUP BY ALL
HAVING count(*) >= 10
