SELECT id, customer_id, credit_card, order_date, delivery_date, cash_or_card, is_delivered,
       product_id, quantity_product
FROM latest_order_rows ANTI JOIN order_updates u USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type) FROM last_order_changes WHERE change_type <> 'delete'
