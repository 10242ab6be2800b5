WITH parsed AS (
  SELECT export_id,
         CASE WHEN orderdate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
              WHEN regexp_full_match(orderdate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   AND TRY_CAST(orderdate AS TIMESTAMP) >= TIMESTAMP '1677-09-21'
                   AND TRY_CAST(orderdate AS TIMESTAMP) < TIMESTAMP '2262-04-12'
              THEN TRY_CAST(orderdate AS TIMESTAMP) END AS orderdate
  FROM order_rows
), per_feed AS (
  SELECT feed, max(exported_at) AS last_export_at, max(exported_at) FILTER (WHERE landed) AS last_landed_at,
         count(*) FILTER (WHERE NOT landed) AS pending_batches
  FROM export_batches
  GROUP BY feed
), newest AS (
  SELECT b.feed, max(p.orderdate) AS latest_order_date
  FROM parsed AS p JOIN export_batches AS b USING (export_id)
  GROUP BY b.feed
)
SELECT f.feed, f.last_export_at, f.last_landed_at, n.latest_order_date, f.pending_batches
FROM per_feed AS f LEFT JOIN newest AS n USING (feed)
