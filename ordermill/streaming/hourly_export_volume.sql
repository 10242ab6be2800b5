SELECT date_trunc('hour', r.exported_at) AS window_start, b.feed, count(*) AS lines,
       count(DISTINCT r.export_id) AS batches
FROM order_rows AS r LEFT JOIN export_batches AS b USING (export_id)
GROUP BY 1, 2
