-- uses: warehouse_daily_agg
SELECT * FROM warehouse_daily_agg
