WITH events AS (
WITH valid AS (
  SELECT orderid, trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS status, changed_at, update_id, source
  FROM status_updates
  WHERE orderid IS NOT NULL AND new_status IS NOT NULL AND trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
)
SELECT orderid, status, changed_at, update_id, source
FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY changed_at DESC, update_id DESC) AS rn FROM valid) AS r
WHERE rn = 1
),
lines AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(amount AS DECIMAL(18, 2))
              WHEN regexp_full_match(amount, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{0,2})?')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(18, 2)) END AS amount_value,
         rank() OVER (PARTITION BY orderid ORDER BY exported_at DESC, export_id DESC) AS place
  FROM silver WHERE orderid <> ''
),
latest AS (SELECT * FROM lines WHERE place = 1),
money AS (
  SELECT orderid, list(currency ORDER BY currency) AS currencies, list(amount ORDER BY currency) AS amounts
  FROM (SELECT orderid, currency, CAST(sum(amount_value) AS DECIMAL(18, 2)) AS amount FROM latest
        WHERE currency IS NOT NULL AND amount_value IS NOT NULL GROUP BY ALL) AS m
  GROUP BY orderid
),
sizes AS (
  SELECT orderid, export_id, exported_at, min(orderdate) AS ordered_at, count(*) AS lines,
         count(DISTINCT upper(sku)) AS products, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM latest GROUP BY ALL
)
SELECT s.*, coalesce(currencies, []) AS currencies, coalesce(amounts, []) AS amounts,
       e.status AS event_status, e.changed_at AS event_changed_at
FROM sizes AS s LEFT JOIN money USING (orderid) LEFT JOIN events AS e USING (orderid)
