SELECT
  category,
  size,
  units,
  CAST(units AS DOUBLE) / nullif(sum(units) OVER (PARTITION BY category), 0) AS share
FROM (
  SELECT category, size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM silver
  WHERE category IS NOT NULL AND category <> '' AND size IS NOT NULL
  GROUP BY 1, 2
) AS per_size
