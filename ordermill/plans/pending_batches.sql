SELECT b.export_id, b.file_name, b.exported_at,
       b.export_id IN (SELECT export_id FROM export_files) AS has_file,
       b.landed AS flagged_landed
FROM export_batches AS b
WHERE NOT b.landed OR b.export_id NOT IN (SELECT export_id FROM order_rows)
