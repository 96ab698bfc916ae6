WITH matched AS (
    SELECT line, year, o.product_id, count(p.product_id) AS matches,
           sum(price::DECIMAL(38, 2) * quantity_product) AS amount
    FROM (SELECT *, row_number() OVER () AS line FROM order_rows) o
    LEFT JOIN product_rows p ON p.product_id = o.product_id
    GROUP BY ALL
)
SELECT year,
       CASE WHEN product_id IS NULL THEN 'no_product' WHEN matches = 0 THEN 'unknown_product'
            WHEN matches > 1 THEN 'multiplied' WHEN amount IS NULL THEN 'no_amount' ELSE 'counted' END AS outcome,
       count(*) AS order_rows, sum(amount) AS kpi_sales
FROM matched
GROUP BY ALL
