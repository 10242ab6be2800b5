WITH valid AS (
  SELECT DISTINCT orderid, trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS stripped, changed_at, update_id
  FROM status_updates
  WHERE orderid IS NOT NULL AND trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
),
changes AS (
  SELECT orderid, changed_at, update_id, upper(stripped[1]) || lower(stripped[2:]) AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY orderid, changed_at ORDER BY update_id DESC) AS rn FROM valid) AS r
  WHERE rn = 1
),
begins AS (
  SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY orderid ORDER BY changed_at) AS before FROM changes) AS c
  WHERE before IS DISTINCT FROM status
),
periods AS (
  SELECT orderid, status, changed_at AS valid_from,
         lead(changed_at) OVER (PARTITION BY orderid ORDER BY changed_at) AS valid_to, update_id
  FROM begins
),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(valid_from) AS DATE), CAST(max(valid_from) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods
)
SELECT day, status, count(*) AS orders, avg(epoch_us(day + INTERVAL 1 DAY) - epoch_us(valid_from)) / 86400e6 AS mean_age_days
FROM days JOIN periods
  ON valid_from < day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
GROUP BY day, status
