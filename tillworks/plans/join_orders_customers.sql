SELECT o.id, o.customer_id, c.country, nullif(count(c.id), 0) AS records
FROM (SELECT *, row_number() OVER () AS order_row FROM raw_orders) o
LEFT JOIN raw_customers c ON c.id = o.customer_id
GROUP BY order_row, o.id, o.customer_id, c.country
