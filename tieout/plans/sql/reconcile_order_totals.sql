WITH ordered AS (
    SELECT o_orderkey AS order_key,
        coalesce(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(14, 2)), 0) AS amount
    FROM orders
), charged AS (
    SELECT l_orderkey AS order_key,
        sum(coalesce(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(14, 2)), 0)::DECIMAL(24, 2)
            * (1 - coalesce(TRY_CAST(l_discount::VARCHAR AS DECIMAL(4, 2)), 0))
            * (1 + coalesce(TRY_CAST(l_tax::VARCHAR AS DECIMAL(4, 2)), 0))) AS amount
    FROM lineitem
    GROUP BY ALL
)
SELECT order_key,
    CASE WHEN c.amount IS NULL THEN 'orders_only' WHEN o.amount IS NULL THEN 'lines_only'
        ELSE 'both' END AS presence,
    CAST(coalesce(o.amount, 0) AS DECIMAL(38, 6)) AS order_total,
    coalesce(c.amount, 0) AS lines_total, order_total - lines_total AS total_diff,
    CAST(abs(total_diff) >= 0.01 AS INT) AS hasDiff
FROM ordered o FULL JOIN charged c USING (order_key)
