WITH tallies (table_name, column_name, row_count, present, readable) AS (
    SELECT 'orders', 'id', count(*), count(id), count(id) FROM order_rows
    UNION ALL SELECT 'orders', 'customer_id', count(*), count(customer_id), count(customer_id) FROM order_rows
    UNION ALL SELECT 'orders', 'order_date', count(*), count(order_text), count(order_date) FROM order_rows
    UNION ALL SELECT 'orders', 'product_id', count(*), count(product_id), count(product_id) FROM order_rows
    UNION ALL SELECT 'orders', 'quantity_product', count(*), count(quantity_product), count(quantity_product)
              FROM order_rows
    UNION ALL SELECT 'products', 'id', count(*), count(nullif(id_text, '')), count(product_id) FROM product_rows
    UNION ALL SELECT 'products', 'name', count(*), count(product), count(product) FROM staged_product_rows
    UNION ALL SELECT 'products', 'price', count(*), count(nullif(price_text, '')), count(price) FROM product_rows
    UNION ALL SELECT 'customers', 'id', count(*), count(id), count(id) FROM raw_customers
)
SELECT table_name, column_name, row_count, row_count - present AS missing_count,
       present - readable AS unreadable_count, readable = row_count AS passed
FROM tallies
