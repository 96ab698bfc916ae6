SELECT id, order_date::VARCHAR AS order_date, year FROM order_rows
