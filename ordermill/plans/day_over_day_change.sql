WITH daily AS (
  SELECT CAST(orderdate AS DATE) AS order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL
  GROUP BY 1
), calendar AS (
  SELECT CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day FROM daily
), filled AS (
  SELECT c.order_day, coalesce(d.units, 0) AS units FROM calendar AS c LEFT JOIN daily AS d USING (order_day)
)
SELECT f.order_day, f.units, p.units AS prev_day_units, f.units - p.units AS dod_change, f.units - w.units AS wow_change
FROM filled AS f
LEFT JOIN filled AS p ON p.order_day = f.order_day - 1
LEFT JOIN filled AS w ON w.order_day = f.order_day - 7
