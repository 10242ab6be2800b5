WITH valid AS (
  SELECT DISTINCT ON (update_id) orderid, update_id, changed_at, trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS s
  FROM status_updates
  WHERE orderid IS NOT NULL AND new_status IS NOT NULL AND trim(new_status, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
), titled AS (
  SELECT orderid, update_id, changed_at, upper(left(s, 1)) || lower(substr(s, 2)) AS status FROM valid
), pairs AS (
  SELECT orderid, lag(status) OVER (PARTITION BY orderid ORDER BY changed_at, update_id) AS from_status,
         status AS to_status
  FROM titled
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT orderid) AS orders
FROM pairs
WHERE from_status IS NOT NULL
GROUP BY 1, 2
