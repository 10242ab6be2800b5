WITH kept AS (
  SELECT CAST(orderdate AS DATE) AS order_day, quantity, orderid FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
), silver_days AS (
  SELECT order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS silver_units, count(orderid) AS silver_orders
  FROM kept GROUP BY 1
), gold_rows AS (
  SELECT orderdate, category, coalesce(sum(quantity), 0) AS gross, count(orderid) AS orders
  FROM silver WHERE orderdate IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), gold_days AS (
  SELECT CAST(orderdate AS DATE) AS order_day, CAST(sum(gross) AS BIGINT) AS gold_units,
         CAST(sum(orders) AS BIGINT) AS gold_orders
  FROM gold_rows GROUP BY 1
)
SELECT coalesce(s.order_day, g.order_day) AS order_day, silver_units, gold_units, silver_orders, gold_orders,
       coalesce(silver_units = gold_units AND silver_orders = gold_orders, false) AS ok
FROM silver_days AS s FULL JOIN gold_days AS g ON s.order_day = g.order_day
