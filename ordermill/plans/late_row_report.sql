WITH parsed AS (
  SELECT export_id, exported_at,
         CASE WHEN orderdate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
              WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   AND TRY_CAST(orderdate AS TIMESTAMP) >= TIMESTAMP '1677-09-21'
                   AND TRY_CAST(orderdate AS TIMESTAMP) < TIMESTAMP '2262-04-12'
              THEN TRY_CAST(orderdate AS TIMESTAMP) END AS orderdate
  FROM order_rows
), lagged AS (
  SELECT p.*, b.feed, CAST(p.exported_at AS DATE) - CAST(p.orderdate AS DATE) AS lag
  FROM parsed AS p LEFT JOIN export_batches AS b USING (export_id)
)
SELECT CAST(date_trunc('month', exported_at) AS DATE) AS export_month, feed,
       count(*) AS lines,
       count(*) FILTER (WHERE orderdate IS NULL) AS unparsed,
       count(*) FILTER (WHERE lag > 7) AS late,
       count(*) FILTER (WHERE lag < 0) AS future,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lagged
GROUP BY 1, 2
