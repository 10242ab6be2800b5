SELECT sku, count(*) AS est_lines
FROM order_rows
WHERE sku IS NOT NULL
GROUP BY sku
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_rows WHERE sku IS NOT NULL)
