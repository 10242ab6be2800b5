WITH catalog AS (
  SELECT upper(sku) AS usku, min(category) AS cat FROM sku_catalog GROUP BY 1
)
SELECT s.export_id, s.orderid, s.sku, s.category,
       CASE WHEN c.cat IS NOT NULL THEN c.cat WHEN s.category <> '' THEN s.category END AS fixed_category,
       CASE WHEN c.cat IS NOT NULL THEN 'catalog' WHEN s.category <> '' THEN 'line' ELSE 'none' END AS source,
       s.quantity
FROM silver AS s LEFT JOIN catalog AS c ON upper(s.sku) = c.usku
