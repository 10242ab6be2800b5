SELECT orderdate, updated_by FROM order_rows
