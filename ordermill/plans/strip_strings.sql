SELECT column_name, raw_value, trim(raw_value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS stripped_value,
       trim(raw_value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) <> raw_value AS changed, count(*) AS lines
FROM (
  SELECT 'orderstatus' AS column_name, orderstatus AS raw_value FROM order_rows
  UNION ALL SELECT 'category', category FROM order_rows
  UNION ALL SELECT 'ship_city', ship_city FROM order_rows
) AS v
WHERE raw_value IS NOT NULL
GROUP BY 1, 2
