WITH counts AS (SELECT export_id, count(*) AS n FROM order_rows GROUP BY export_id),
complete AS (
  SELECT export_id, row_number() OVER (PARTITION BY file_name ORDER BY exported_at, export_id) AS delivery
  FROM export_batches JOIN counts USING (export_id) WHERE landed AND declared_rows = n
),
passed AS (
  SELECT * FROM silver
  WHERE export_id IN (SELECT export_id FROM complete WHERE delivery = 1)
    AND orderdate IS NOT NULL AND category <> '' AND quantity >= 0 AND orderid IS NOT NULL
)
SELECT
  orderdate,
  category,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_revenue,
  CAST(coalesce(sum(CASE WHEN orderstatus IN ('Shipped', 'Delivered', 'Completed') THEN quantity ELSE 0 END), 0) AS BIGINT) AS net_amount,
  count(orderid) AS total_orders,
  round_even(CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(orderid), 0) * 100, 0) / 100 AS average_ticket
FROM passed
WHERE orderdate IS NOT NULL AND category IS NOT NULL
GROUP BY orderdate, category
