WITH cells AS (
    UNPIVOT (
        SELECT customer_id::VARCHAR AS customer_id, product_id::VARCHAR AS product_id, credit_card FROM order_rows
    ) ON COLUMNS(*) INTO NAME column_name VALUE key_value
)
SELECT column_name, key_value, count(*) AS estimated_rows,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows
FROM cells
GROUP BY column_name, key_value
QUALIFY estimated_rows * 200 >= total_rows
