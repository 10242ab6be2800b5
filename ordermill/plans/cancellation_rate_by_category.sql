SELECT
  category,
  CAST(date_trunc('month', orderdate) AS DATE) AS month,
  count(*) AS lines,
  count(*) FILTER (WHERE lower(orderstatus) = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE lower(orderstatus) = 'returned') AS returned,
  count(*) FILTER (WHERE lower(orderstatus) = 'cancelled') / count(*) AS cancel_rate,
  count(*) FILTER (WHERE lower(orderstatus) = 'returned') / count(*) AS return_rate
FROM silver
WHERE orderdate IS NOT NULL AND category IS NOT NULL AND category <> ''
GROUP BY 1, 2
