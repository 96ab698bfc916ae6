SELECT id, order_date, product_id, category, quantity_product,
       exp(avg(ln(abs(quantity_product::DOUBLE))) OVER (PARTITION BY category)) AS typical_quantity, amount
FROM sale_rows
WHERE quantity_product <> 0
QUALIFY abs(quantity_product::DOUBLE) > 100 * typical_quantity
