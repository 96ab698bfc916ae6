WITH orphans AS (
    SELECT 'customer' AS kind, customer_id AS missing_id, landed_at
    FROM order_rows o ANTI JOIN raw_customers c ON c.id = o.customer_id
    UNION ALL
    SELECT 'product', product_id, landed_at FROM order_rows ANTI JOIN product_rows USING (product_id)
)
SELECT kind, missing_id, count(*) AS order_rows, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM orphans
GROUP BY ALL
