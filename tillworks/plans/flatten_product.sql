SELECT id, product_id, quantity_product FROM order_rows
