SELECT id, category, sum(price::DECIMAL(38, 2) * quantity_product) AS sales
FROM (SELECT *, row_number() OVER () AS order_row FROM order_rows)
JOIN product_rows USING (product_id)
GROUP BY order_row, id, category
