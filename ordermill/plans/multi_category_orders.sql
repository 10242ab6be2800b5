WITH pairs AS (
  SELECT DISTINCT orderid, category FROM silver WHERE orderid IS NOT NULL AND category IS NOT NULL AND category <> ''
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
FROM pairs AS a JOIN pairs AS b ON a.orderid = b.orderid AND a.category < b.category
GROUP BY 1, 2
