SELECT CASE grouping(order_day, category) WHEN 0 THEN 'day_category' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       order_day, category,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_units,
       CAST(coalesce(sum(quantity) FILTER (WHERE orderstatus IN ('Shipped', 'Delivered', 'Completed')), 0) AS BIGINT) AS net_units
FROM (SELECT CAST(orderdate AS DATE) AS order_day, * EXCLUDE (orderdate) FROM silver) AS s
WHERE order_day IS NOT NULL AND category IS NOT NULL
GROUP BY GROUPING SETS ((order_day, category), (order_day), ())
