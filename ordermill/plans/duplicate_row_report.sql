WITH per_row AS (
  SELECT *, count(*) AS n FROM order_rows GROUP BY ALL
), ranked AS (
  SELECT export_id, n,
         row_number() OVER (PARTITION BY orderid, orderdate, orderstatus, fulfilment, saleschannel, shipservicelevel,
                                         sku, category, size, quantity, currency, amount, ship_city, ship_state,
                                         ship_postal_code, ship_country, promotion_ids, b2b, updated_by
                            ORDER BY exported_at, export_id) AS rn
  FROM per_row
)
SELECT export_id, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
       CAST(coalesce(sum(n) FILTER (WHERE rn > 1), 0) AS BIGINT) AS cross_batch_lines
FROM ranked
GROUP BY export_id
