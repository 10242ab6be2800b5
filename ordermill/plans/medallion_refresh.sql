SELECT 'bronze' AS layer, 'bronze_sales_raw' AS table_name, count(*) AS row_count FROM order_rows
UNION ALL
SELECT 'silver', 'silver_sales_clean', count(*) FROM silver
UNION ALL
SELECT 'gold', 'gold_daily_sales', count(*)
FROM (SELECT DISTINCT orderdate, category FROM silver WHERE orderdate IS NOT NULL AND category IS NOT NULL) AS g
