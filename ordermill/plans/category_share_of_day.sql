SELECT order_day, category, units,
       CAST(units AS DOUBLE) / nullif(CAST(sum(units) OVER (PARTITION BY order_day) AS DOUBLE), 0) AS share
FROM (
  SELECT CAST(orderdate AS DATE) AS order_day, category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
) AS daily
