SELECT
  CAST(orderdate AS DATE) AS order_day,
  category,
  count(DISTINCT orderid) AS distinct_orders,
  count(*) AS order_lines
FROM silver
WHERE orderdate IS NOT NULL AND category IS NOT NULL AND orderid IS NOT NULL
GROUP BY 1, 2
