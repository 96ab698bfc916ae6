WITH daily AS (
    SELECT product_id, order_date, sum(quantity_product)::BIGINT AS units
    FROM order_rows
    WHERE product_id IS NOT NULL AND quantity_product IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.product_id, d.order_date, d.units,
       (sum(e.units) FILTER (d.order_date - e.order_date < 7))::BIGINT AS units_7d,
       sum(e.units)::BIGINT AS units_28d
FROM daily d
JOIN daily e ON e.product_id = d.product_id AND d.order_date - e.order_date BETWEEN 0 AND 27
GROUP BY ALL
