WITH priced AS (
    SELECT o.*, (
        SELECT h.price::DECIMAL(38, 2)
        FROM product_loads h
        WHERE h.product_id = o.product_id AND h.price IS NOT NULL
          AND make_timestamp(epoch_us(h.loaded_at))::DATE <= o.order_date
        ORDER BY h.loaded_at DESC, h.price
        LIMIT 1
    ) AS price
    FROM order_rows o
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT product_id, year, count(*) AS orders, count(*) - count(price) AS unpriced_orders,
       sum(price * quantity_product) AS sales
FROM priced
GROUP BY ALL
