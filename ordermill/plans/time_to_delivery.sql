WITH per_order AS (
  SELECT orderid,
         min(orderdate) AS ordered_at,
         count(DISTINCT CASE WHEN category <> '' THEN category END) AS cats,
         min(CASE WHEN category <> '' THEN category END) AS category
  FROM silver
  WHERE orderid IS NOT NULL
  GROUP BY orderid
), delivered AS (
  SELECT orderid, min(changed_at) AS delivered_at
  FROM status_updates
  WHERE orderid IS NOT NULL AND lower(trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = 'delivered'
  GROUP BY orderid
), spans AS (
  SELECT category, (epoch_us(delivered_at) - epoch_us(ordered_at)) / 1000000.0 / 86400.0 AS days
  FROM per_order JOIN delivered USING (orderid)
  WHERE cats = 1 AND ordered_at IS NOT NULL
), ranked AS (
  SELECT category, days,
         row_number() OVER (PARTITION BY category ORDER BY days) AS rn,
         count(*) OVER (PARTITION BY category) AS n
  FROM spans
  WHERE days >= 0
)
SELECT
  category,
  max(n) AS orders,
  max(days) FILTER (WHERE rn = (n + 1) // 2) AS median_days,
  max(days) FILTER (WHERE rn = (n * 9 + 9) // 10) AS p90_days,
  avg(days) AS mean_days
FROM ranked
GROUP BY category
