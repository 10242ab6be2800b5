SELECT
  ship_country,
  ship_state,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  count(*) AS lines,
  count(DISTINCT orderid) AS distinct_orders
FROM silver
GROUP BY 1, 2
