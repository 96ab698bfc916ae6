SELECT o.id, order_date, year, cash_or_card, customer_id, c.id IS NOT NULL AS customer_found, country, city,
       o.product_id, p.product_id IS NOT NULL AS product_found, category, price, quantity_product,
       price::DECIMAL(38, 2) * quantity_product AS amount
FROM order_rows o
LEFT JOIN served_customers c ON c.id = o.customer_id
LEFT JOIN catalogue p ON p.product_id = o.product_id
