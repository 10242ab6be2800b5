WITH daily AS (
  SELECT category, CAST(orderdate AS DATE) AS order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE orderdate IS NOT NULL AND category IS NOT NULL
  GROUP BY 1, 2
), calendar AS (
  SELECT category, CAST(unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY)) AS DATE) AS order_day
  FROM daily GROUP BY category
), filled AS (
  SELECT c.category, c.order_day, coalesce(d.units, 0) AS units
  FROM calendar AS c LEFT JOIN daily AS d USING (category, order_day)
), stats AS (
  SELECT category, order_day, units,
         count(*) OVER w AS n, avg(units) OVER w AS baseline_mean, stddev_pop(units) OVER w AS baseline_sd
  FROM filled
  WINDOW w AS (PARTITION BY category ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT category, order_day, units, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd > 0 THEN (units - baseline_mean) / baseline_sd END AS z
FROM stats
WHERE n = 28 AND ((baseline_sd > 0 AND abs((units - baseline_mean) / baseline_sd) >= 3)
                  OR (baseline_sd = 0 AND units <> baseline_mean))
