SELECT
  orderdate,
  category,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_revenue,
  CAST(coalesce(sum(CASE WHEN orderstatus IN ('Shipped', 'Delivered', 'Completed') THEN quantity ELSE 0 END), 0) AS BIGINT) AS net_amount,
  count(orderid) AS total_orders,
  round_even(CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(orderid), 0) * 100, 0) / 100 AS average_ticket,
  CAST(date_trunc('month', orderdate) AS DATE) AS order_month
FROM silver
WHERE orderdate IS NOT NULL AND category IS NOT NULL
GROUP BY orderdate, category
