SELECT id, product_id, category, price, quantity_product FROM order_rows JOIN product_rows USING (product_id)
