SELECT lines, count(*) AS orders, CAST(coalesce(sum(u), 0) AS BIGINT) AS units
FROM (
  SELECT orderid, count(*) AS lines, sum(quantity) AS u
  FROM silver
  WHERE orderid IS NOT NULL
  GROUP BY orderid
) AS per_order
GROUP BY lines
