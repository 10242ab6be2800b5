SELECT sku, units, CAST(units AS DOUBLE) / CAST(total AS DOUBLE) AS share, rank
FROM (
  SELECT sku, units,
         CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank,
         sum(units) OVER () AS total
  FROM (
    SELECT sku, CAST(sum(quantity) AS BIGINT) AS units
    FROM silver
    WHERE sku IS NOT NULL AND quantity IS NOT NULL
    GROUP BY sku
  ) AS per_sku
) AS ranked
WHERE rank <= 20
