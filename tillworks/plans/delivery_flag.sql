SELECT id, delivery_text AS delivery_date, is_delivered FROM order_rows
