SELECT
  category,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'shipped'), 0) AS BIGINT) AS shipped,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'delivered'), 0) AS BIGINT) AS delivered,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'completed'), 0) AS BIGINT) AS completed,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'cancelled'), 0) AS BIGINT) AS cancelled,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'returned'), 0) AS BIGINT) AS returned,
  CAST(coalesce(sum(quantity) FILTER (WHERE w = 'pending'), 0) AS BIGINT) AS pending,
  CAST(coalesce(sum(quantity) FILTER (WHERE w IS NULL OR w NOT IN ('shipped', 'delivered', 'completed', 'cancelled', 'returned', 'pending')), 0) AS BIGINT) AS other,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total
FROM (SELECT *, lower(orderstatus) AS w FROM silver) AS s
WHERE category IS NOT NULL
GROUP BY category
