SELECT category, order_day, units,
       CAST(sum(units) OVER (PARTITION BY category, year(order_day) ORDER BY order_day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_units
FROM (
  SELECT category, CAST(orderdate AS DATE) AS order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
) AS daily
