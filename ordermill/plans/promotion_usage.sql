WITH lines AS (
  SELECT row_number() OVER () AS line_id, orderid, quantity, promotion_ids FROM silver
  WHERE promotion_ids IS NOT NULL
), codes AS (
  SELECT DISTINCT line_id, orderid, quantity, trim(code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS promotion_id
  FROM (SELECT line_id, orderid, quantity, unnest(string_split(promotion_ids, ',')) AS code FROM lines) AS pieces
  WHERE trim(code, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> ''
)
SELECT promotion_id, count(*) AS lines, count(DISTINCT orderid) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM codes
GROUP BY promotion_id
