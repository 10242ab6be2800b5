WITH raw AS (
  SELECT category AS raw_category, count(*) AS lines FROM order_rows GROUP BY 1
), canon AS (
  SELECT lower(category) AS k, min(category) AS canonical FROM sku_catalog GROUP BY 1
), joined AS (
  SELECT raw_category, trim(raw_category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS stripped, canonical, lines
  FROM raw LEFT JOIN canon ON lower(trim(raw_category, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) = canon.k
)
SELECT raw_category, stripped, canonical,
       CASE WHEN raw_category IS NULL OR raw_category IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'null'
            WHEN stripped = '' THEN 'blank'
            WHEN raw_category = canonical THEN 'exact'
            WHEN canonical IS NOT NULL THEN 'fixable'
            ELSE 'unknown' END AS kind,
       lines
FROM joined
