WITH batch_days AS (
  SELECT export_id, min(exported_at) AS exported_at, max(CAST(orderdate AS DATE)) AS max_day
  FROM silver
  GROUP BY export_id
), marks AS (
  SELECT export_id,
         max(max_day) OVER (ORDER BY exported_at, export_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 7 DAY AS watermark
  FROM batch_days
), kept AS (
  SELECT s.*, CAST(s.orderdate AS DATE) AS order_day
  FROM silver AS s JOIN marks AS m USING (export_id)
  WHERE s.orderdate IS NOT NULL AND (m.watermark IS NULL OR CAST(s.orderdate AS DATE) >= m.watermark)
)
SELECT order_day, category,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS gross_revenue,
       CAST(coalesce(sum(CASE WHEN orderstatus IN ('Shipped', 'Delivered', 'Completed') THEN quantity ELSE 0 END), 0) AS BIGINT) AS net_amount,
       count(orderid) AS total_orders,
       round_even(CAST(coalesce(sum(quantity), 0) AS DOUBLE) / nullif(count(orderid), 0) * 100, 0) / 100 AS average_ticket
FROM kept
WHERE category IS NOT NULL
GROUP BY 1, 2
