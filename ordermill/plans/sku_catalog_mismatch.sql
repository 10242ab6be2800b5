WITH pairs AS (
  SELECT sku, category, count(*) AS lines FROM silver WHERE sku IS NOT NULL GROUP BY 1, 2
), folded AS (
  SELECT upper(sku) AS usku, min(category) AS case_category FROM sku_catalog GROUP BY 1
), judged AS (
  SELECT p.sku, p.category, p.lines, c.sku AS exact_sku, c.category AS exact_category, f.usku, f.case_category,
         CASE WHEN c.sku IS NULL AND f.usku IS NOT NULL THEN 'case_only'
              WHEN c.sku IS NULL THEN 'unknown_sku'
              WHEN p.category IS NULL OR p.category = '' OR lower(p.category) <> lower(c.category) THEN 'category_mismatch'
         END AS issue
  FROM pairs AS p
  LEFT JOIN sku_catalog AS c ON p.sku = c.sku
  LEFT JOIN folded AS f ON upper(p.sku) = f.usku
)
SELECT sku, category, issue, CASE WHEN exact_sku IS NOT NULL THEN exact_category ELSE case_category END AS catalog_category, lines
FROM judged
WHERE issue IS NOT NULL
