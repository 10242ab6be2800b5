SELECT
  orderstatus,
  count(*) AS lines,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
  coalesce(orderstatus IN ('Shipped', 'Delivered', 'Completed'), false) AS in_net
FROM silver
GROUP BY orderstatus
