WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders
    FROM (
        SELECT DISTINCT customer_id, order_date, product_id
        FROM order_rows
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
    )
),
basket_count AS (
    SELECT count(DISTINCT (customer_id, order_date)) FROM contents
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.holders AS baskets_a, b.holders AS baskets_b,
       count(*) * (FROM basket_count) / (a.holders * b.holders) AS lift
FROM contents a
JOIN contents b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3 AND count(*) * 10000 >= (FROM basket_count)
