WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM order_rows)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY buyers >= 10
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM purchases a
JOIN purchases b USING (customer_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) * 6 >= a.buyers + b.buyers
