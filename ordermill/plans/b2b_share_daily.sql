SELECT
  CAST(orderdate AS DATE) AS order_day,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  CAST(coalesce(sum(quantity) FILTER (WHERE b2b), 0) AS BIGINT) AS b2b_units,
  count(*) FILTER (WHERE b2b IS NULL) AS unknown_lines,
  CAST(coalesce(sum(quantity) FILTER (WHERE b2b), 0) AS DOUBLE) / nullif(coalesce(sum(quantity), 0), 0) AS b2b_share
FROM silver
WHERE orderdate IS NOT NULL
GROUP BY 1
