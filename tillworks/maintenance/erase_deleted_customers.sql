SELECT o.id, if(gone.id IS NULL, customer_id, NULL) AS customer_id,
       if(gone.id IS NULL, credit_card, NULL) AS credit_card, order_text AS order_date,
       delivery_text AS delivery_date, product_id, quantity_product, cash_or_card, gone.id IS NOT NULL AS erased
FROM order_rows o
LEFT JOIN last_customer_changes gone ON gone.id = o.customer_id AND gone.change_type = 'delete'
