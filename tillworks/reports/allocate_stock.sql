WITH demands AS (
    SELECT product_id, id AS order_id, min(order_date) AS order_date, max(quantity_product) AS wanted
    FROM order_rows
    WHERE delivery_text IS NULL AND id IS NOT NULL AND product_id IS NOT NULL
      AND quantity_product > 0 AND order_date IS NOT NULL
    GROUP BY ALL
),
queued AS (
    SELECT d.*, coalesce(stock_quantity, 0) + wanted::HUGEINT
                - sum(wanted) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS remaining
    FROM demands d
    LEFT JOIN served_products p ON p.id = d.product_id
)
SELECT product_id, order_id, order_date, wanted,
       least(wanted, greatest(remaining, 0))::BIGINT AS allocated, wanted - allocated AS shortfall
FROM queued
