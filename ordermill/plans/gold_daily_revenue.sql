WITH priced AS (
  SELECT CAST(orderdate AS DATE) AS order_day, category, currency, orderstatus,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(amount AS DECIMAL(18, 2))
              WHEN regexp_full_match(amount, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{0,2})?')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(18, 2)) END AS amount_value
  FROM silver
)
SELECT order_day, category, currency,
       CAST(coalesce(sum(amount_value), 0) AS DECIMAL(18, 2)) AS gross_amount,
       CAST(coalesce(sum(amount_value) FILTER (WHERE orderstatus IN ('Shipped', 'Delivered', 'Completed')), 0) AS DECIMAL(18, 2)) AS net_amount,
       count(*) AS lines,
       count(amount_value) AS priced_lines
FROM priced
WHERE order_day IS NOT NULL AND category IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2, 3
