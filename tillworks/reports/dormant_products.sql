SELECT p.id AS product_id, stock_quantity, price::DECIMAL(38, 2) * stock_quantity AS stock_value,
       max(order_date) AS last_order_date
FROM served_products p
LEFT JOIN order_rows o ON o.product_id = p.id AND o.order_date < DATE '2025-01-01'
WHERE stock_quantity > 0
GROUP BY ALL
HAVING count(*) FILTER (order_date >= DATE '2024-07-05') = 0
