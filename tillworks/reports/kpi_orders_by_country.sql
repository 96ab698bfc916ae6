SELECT c.country, count(o.id) AS orders
FROM raw_orders o
LEFT JOIN raw_customers c ON c.id = o.customer_id
GROUP BY ALL
ORDER BY orders DESC, country NULLS LAST
