SELECT export_id, file_name, exported_at, original_export_id,
       (epoch_us(exported_at) - epoch_us(original_at)) // 3600000000 AS hours_after_original
FROM (
  SELECT export_id, file_name, exported_at,
         first_value(export_id) OVER w AS original_export_id,
         first_value(exported_at) OVER w AS original_at
  FROM export_batches
  WINDOW w AS (PARTITION BY file_name ORDER BY exported_at, export_id)
) AS b
WHERE export_id <> original_export_id
