SELECT * FROM staged_order_rows
