WITH offered AS (
    SELECT 'orders' AS table_name, id, false AS loaded FROM raw_orders
    UNION ALL SELECT 'products', product_id, product_id IN (SELECT id FROM served_products) FROM product_rows
    UNION ALL SELECT 'customers', id, id IN (SELECT id FROM served_customers) FROM raw_customers
)
SELECT table_name, id, count(*) AS row_count, coalesce(bool_or(loaded), false) AS already_loaded
FROM offered
GROUP BY ALL
HAVING id IS NULL OR row_count > 1 OR already_loaded
