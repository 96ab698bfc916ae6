WITH spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap,
           count(category) OVER (PARTITION BY customer_id, category) AS bought
    FROM sale_rows
)
SELECT c.id AS customer_id, count(s.customer_id) AS orders, coalesce(sum(amount), 0) AS sales,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       nullif(max(gap), 0)::INT AS longest_gap_days, first(category ORDER BY bought DESC, category) AS top_category
FROM served_customers c
LEFT JOIN spaced s ON s.customer_id = c.id
GROUP BY c.id
