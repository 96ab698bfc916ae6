WITH versions AS (
    SELECT 'before' AS state, order_date, product_id, quantity_product FROM order_rows
    UNION ALL
    SELECT 'after', order_date, product_id, quantity_product FROM order_rows ANTI JOIN order_updates USING (id)
    UNION ALL
    SELECT 'after', order_date, product_id, quantity_product FROM last_order_changes WHERE change_type <> 'delete'
)
SELECT year(order_date)::INT AS year, category,
       count(*) FILTER (state = 'before') AS orders_before,
       count(*) FILTER (state = 'after') AS orders_after,
       coalesce(sum(price::DECIMAL(38, 2) * quantity_product) FILTER (state = 'before'), 0) AS sales_before,
       coalesce(sum(price::DECIMAL(38, 2) * quantity_product) FILTER (state = 'after'), 0) AS sales_after
FROM versions
JOIN catalogue USING (product_id)
GROUP BY ALL
