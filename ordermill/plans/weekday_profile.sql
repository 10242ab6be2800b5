SELECT category, CAST(isodow(order_day) AS INTEGER) AS weekday, count(*) AS days,
       avg(units) AS avg_units, max(units) AS max_units
FROM (
  SELECT category, CAST(orderdate AS DATE) AS order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
) AS daily
GROUP BY 1, 2
