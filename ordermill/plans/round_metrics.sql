SELECT
  orderdate,
  category,
  CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(orderid), 0) AS raw_ticket,
  round_even(CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(orderid), 0) * 100, 0) / 100 AS rounded_ticket
FROM silver
WHERE orderdate IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
