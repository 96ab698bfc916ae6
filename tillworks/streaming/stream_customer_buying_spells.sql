WITH spaced AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM order_rows
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell FROM spaced
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS orders, coalesce(sum(quantity_product), 0)::BIGINT AS units
FROM numbered
GROUP BY customer_id, spell
