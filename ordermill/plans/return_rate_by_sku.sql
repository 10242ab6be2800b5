SELECT sku, lines, returned, return_rate,
       CAST(dense_rank() OVER (ORDER BY return_rate DESC) AS INTEGER) AS rank
FROM (
  SELECT upper(sku) AS sku,
         count(*) AS lines,
         count(*) FILTER (WHERE lower(orderstatus) = 'returned') AS returned,
         CAST(count(*) FILTER (WHERE lower(orderstatus) = 'returned') AS DOUBLE) / count(*) AS return_rate
  FROM silver
  WHERE sku IS NOT NULL
  GROUP BY 1
  HAVING count(*) >= 30
) AS per_sku
