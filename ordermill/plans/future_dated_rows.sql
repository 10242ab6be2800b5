WITH parsed AS (
  SELECT export_id, orderid, exported_at,
         CASE WHEN orderdate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
              WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   AND TRY_CAST(orderdate AS TIMESTAMP) >= TIMESTAMP '1677-09-21'
                   AND TRY_CAST(orderdate AS TIMESTAMP) < TIMESTAMP '2262-04-12'
              THEN TRY_CAST(orderdate AS TIMESTAMP) END AS orderdate
  FROM order_rows
)
SELECT export_id, orderid, orderdate, exported_at,
       CAST((epoch_us(orderdate) - epoch_us(exported_at)) // 86400000000 AS INTEGER) AS days_ahead
FROM parsed
WHERE orderdate > exported_at
