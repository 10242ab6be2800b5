SELECT
  category,
  orderstatus,
  count(*) FILTER (WHERE quantity = 0) AS zero_lines,
  count(*) FILTER (WHERE quantity < 0) AS negative_lines,
  CAST(coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS negative_units
FROM silver
WHERE quantity <= 0
GROUP BY 1, 2
