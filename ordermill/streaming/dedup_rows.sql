SELECT DISTINCT * FROM order_rows
