SELECT id, product AS name, category, price, 0 AS stock_quantity, NULL::VARCHAR AS description,
       (FROM run) AS load_date
FROM staged_product_rows
