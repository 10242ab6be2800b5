SELECT order_day, category, gross_units, rank
FROM (
  SELECT order_day, category, gross_units,
         CAST(rank() OVER (PARTITION BY order_day ORDER BY gross_units DESC) AS INTEGER) AS rank
  FROM (
    SELECT CAST(orderdate AS DATE) AS order_day, category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_units
    FROM silver
    WHERE orderdate IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2
  ) AS daily
) AS ranked
WHERE rank <= 3
