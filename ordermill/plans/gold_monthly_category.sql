SELECT
  CAST(date_trunc('month', orderdate) AS DATE) AS month,
  category,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_units,
  CAST(coalesce(sum(quantity) FILTER (WHERE orderstatus IN ('Shipped', 'Delivered', 'Completed')), 0) AS BIGINT) AS net_units,
  count(orderid) AS order_lines,
  count(DISTINCT orderid) AS distinct_orders
FROM silver
WHERE orderdate IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
