WITH RECURSIVE p AS (
  SELECT DISTINCT orderid, upper(sku) AS sku FROM silver WHERE orderid IS NOT NULL AND sku IS NOT NULL
), linked AS (
  SELECT a.sku AS a, b.sku AS b
  FROM p AS a JOIN p AS b ON a.orderid = b.orderid AND a.sku < b.sku
  GROUP BY 1, 2
  HAVING count(*) >= 3
), edges AS (
  SELECT a, b FROM linked UNION SELECT b, a FROM linked
), reach(node, start) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.start FROM reach AS r JOIN edges AS e ON e.a = r.node
), comp AS (
  SELECT node AS sku, min(start) AS component FROM reach GROUP BY node
)
SELECT sku, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
