WITH parsed AS (
  SELECT export_id, orderid, sku, category, quantity,
         CASE WHEN orderdate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE orderdate END AS orderdate_text
  FROM typed
), checked AS (
  SELECT export_id, orderid, orderdate_text, sku,
         list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(orderdate_text, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                                   AND TRY_CAST(orderdate_text AS TIMESTAMP) >= TIMESTAMP '1677-09-21'
                                   AND TRY_CAST(orderdate_text AS TIMESTAMP) < TIMESTAMP '2262-04-12', false)
                THEN 'bad_date' END,
           CASE WHEN category IS NULL OR trim(category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) = '' THEN 'no_category' END,
           CASE WHEN quantity IS NULL THEN 'no_quantity' END,
           CASE WHEN quantity < 0 THEN 'negative_quantity' END,
           CASE WHEN orderid IS NULL THEN 'no_orderid' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
)
SELECT export_id, orderid, orderdate_text, sku, reasons FROM checked WHERE len(reasons) > 0
