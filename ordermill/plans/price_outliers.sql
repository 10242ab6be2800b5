WITH priced AS (
  SELECT export_id, orderid, sku, quantity, currency,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(amount AS DECIMAL(18, 2))
              WHEN regexp_full_match(amount, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{0,2})?')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(18, 2)) END AS amount_value
  FROM silver
), joined AS (
  SELECT p.export_id, p.orderid, p.sku, p.quantity,
         CAST(p.amount_value AS DOUBLE) / p.quantity AS unit_amount, c.list_price
  FROM priced AS p JOIN sku_catalog AS c ON p.sku = c.sku AND p.currency = c.currency
  WHERE p.quantity > 0 AND p.amount_value IS NOT NULL AND c.list_price IS NOT NULL
)
SELECT *, unit_amount / list_price AS ratio FROM joined
WHERE unit_amount / list_price < 0.5 OR unit_amount / list_price > 1.5
