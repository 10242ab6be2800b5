WITH codes AS (
  SELECT ship_postal_code AS raw_code, count(*) AS lines
  FROM order_rows
  WHERE ship_postal_code IS NOT NULL AND ship_postal_code NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
  GROUP BY 1
), cut AS (
  SELECT raw_code, lines, regexp_replace(trim(raw_code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\.0$', '') AS s FROM codes
), fixed AS (
  SELECT raw_code, lines,
         CASE WHEN regexp_full_match(s, '[0-9]+') AND length(s) < 5 THEN lpad(s, 5, '0') ELSE s END AS repaired
  FROM cut
)
SELECT raw_code, repaired, regexp_full_match(repaired, '[0-9]{5}') AS valid, lines FROM fixed
