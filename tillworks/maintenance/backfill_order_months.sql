SELECT coalesce(left(order_date::VARCHAR, 7), 'unknown') AS order_month,
       count(*) FILTER (epoch_us(landed_at) < epoch_us(TIMESTAMP '2024-07-01')) AS rows_before,
       count(*) - rows_before AS rows_added, count(*) AS rows_after, rows_added > 0 AS touched
FROM order_rows
GROUP BY order_month
