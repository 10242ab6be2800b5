WITH daily AS (
  SELECT category, CAST(orderdate AS DATE) AS order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
), calendar AS (
  SELECT category, CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day
  FROM daily
  GROUP BY category
), filled AS (
  SELECT c.category, c.order_day, coalesce(d.units, 0) AS units
  FROM calendar AS c LEFT JOIN daily AS d USING (category, order_day)
)
SELECT category, order_day, units,
       avg(units) OVER (PARTITION BY category ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
