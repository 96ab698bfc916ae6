SELECT customer_id, count(id) AS orders FROM raw_orders GROUP BY ALL ORDER BY orders DESC, customer_id NULLS LAST
