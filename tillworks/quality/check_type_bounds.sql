WITH customer_texts AS (
    UNPIVOT (SELECT * EXCLUDE (id, birthday) FROM raw_customers) ON COLUMNS(*) INTO NAME name VALUE text
),
checked (table_name, column_name, bad_value, offends) AS (
    SELECT 'orders', 'credit_card', credit_card, length(rtrim(credit_card, ' ')) > 20 FROM order_rows
    UNION ALL SELECT 'orders', 'order_date', order_text, order_date IS NULL FROM order_rows
    UNION ALL SELECT 'orders', 'delivery_date', delivery_text, delivery_date IS NULL FROM order_rows
    UNION ALL SELECT 'orders', 'quantity_product', quantity_product::VARCHAR,
                     try_cast(quantity_product AS INT) IS NULL FROM order_rows
    UNION ALL SELECT 'products', 'name', product, length(rtrim(product, ' ')) > 255 FROM product_rows
    UNION ALL SELECT 'products', 'category', category, length(rtrim(category, ' ')) > 100 FROM product_rows
    UNION ALL SELECT 'products', 'id', nullif(id_text, ''), product_id IS NULL FROM product_rows
    UNION ALL SELECT 'products', 'price', nullif(price_text, ''), try_cast(price AS DECIMAL(10, 2)) IS NULL
              FROM product_rows
    UNION ALL SELECT 'customers', 'birthday', birthday_text, unreadable FROM customer_rows
    UNION ALL SELECT 'customers', name, text,
                     length(rtrim(text, ' ')) > CASE WHEN name IN ('first_name', 'last_name', 'email') THEN 255
                                                     WHEN name IN ('gender', 'phone') THEN 50 ELSE 100 END
              FROM customer_texts
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM checked
WHERE offends AND bad_value IS NOT NULL
GROUP BY ALL
