SELECT s.sku,
       count(*) FILTER (WHERE CAST(s.orderdate AS DATE) < c.launched_on) AS before_launch,
       count(*) FILTER (WHERE c.discontinued_on IS NOT NULL AND CAST(s.orderdate AS DATE) > c.discontinued_on) AS after_discontinued,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units
FROM silver AS s JOIN sku_catalog AS c ON s.sku = c.sku
WHERE s.orderdate IS NOT NULL
  AND (CAST(s.orderdate AS DATE) < c.launched_on
       OR (c.discontinued_on IS NOT NULL AND CAST(s.orderdate AS DATE) > c.discontinued_on))
GROUP BY s.sku
