WITH text_columns AS (
  SELECT orderid, orderdate, orderstatus, fulfilment, saleschannel, shipservicelevel, sku, category, size,
         quantity, currency, amount, ship_city, ship_state, ship_postal_code, ship_country, promotion_ids,
         b2b, updated_by
  FROM order_rows
), v AS (
  SELECT * FROM text_columns UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    orderid, orderdate, orderstatus, fulfilment, saleschannel, shipservicelevel, sku, category, size,
    quantity, currency, amount, ship_city, ship_state, ship_postal_code, ship_country, promotion_ids,
    b2b, updated_by))
), c AS (
  SELECT column_name, value,
         value IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND value <> '' AS is_token,
         trim(value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '' AS is_blank,
         trim(value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> value AS is_padded
  FROM v
)
SELECT column_name,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND is_token) AS tokens,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT is_token AND is_blank) AS blanks,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT is_token AND NOT is_blank AND is_padded) AS padded,
       count(DISTINCT value) AS distinct_values
FROM c
GROUP BY column_name
