WITH t AS (
  SELECT export_id, orderdate AS orderdate_text,
         CASE WHEN orderdate IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE orderdate END AS v
  FROM order_rows
), parsed AS (
  SELECT export_id, orderdate_text,
         coalesce(
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(v AS TIMESTAMP) END,
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(v AS TIMESTAMP) END,
           CASE WHEN regexp_full_match(v, '\d{1,2}/\d{1,2}/\d{4}') THEN TRY_CAST(printf('%s-%02d-%02d',
                  split_part(v, '/', 3), CAST(split_part(v, '/', 1) AS INTEGER), CAST(split_part(v, '/', 2) AS INTEGER)) AS TIMESTAMP) END
         ) AS ts
  FROM t
)
SELECT export_id, orderdate_text,
       CASE WHEN ts >= TIMESTAMP '1677-09-21' AND ts < TIMESTAMP '2262-04-12' THEN ts END AS orderdate
FROM parsed
