WITH p AS (
  SELECT DISTINCT orderid, upper(sku) AS sku FROM silver WHERE orderid IS NOT NULL AND sku IS NOT NULL
), n AS (
  SELECT count(DISTINCT orderid) AS n FROM p
), c AS (
  SELECT sku, count(*) AS k FROM p GROUP BY sku
), pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
  FROM p AS a JOIN p AS b ON a.orderid = b.orderid AND a.sku < b.sku
  GROUP BY 1, 2
  HAVING count(*) >= 3
)
SELECT sku_a, sku_b, orders, CAST(orders AS DOUBLE) / n.n AS support,
       CAST(orders * n.n AS DOUBLE) / CAST(ca.k * cb.k AS DOUBLE) AS lift
FROM pairs CROSS JOIN n JOIN c AS ca ON ca.sku = sku_a JOIN c AS cb ON cb.sku = sku_b
