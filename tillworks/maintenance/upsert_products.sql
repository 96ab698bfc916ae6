WITH accepted AS (
    SELECT *
    FROM (
        SELECT DISTINCT product_id AS id, product AS name, nullif(category, '') AS category,
               try_cast(price AS DECIMAL(10, 2)) AS price
        FROM product_rows
        WHERE product_id IS NOT NULL AND product <> '' AND abs(price) < 100000000
    )
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
changed AS (
    SELECT * FROM accepted EXCEPT SELECT id, name, category, price FROM served_products
)
SELECT * REPLACE (make_timestamp(epoch_us(load_date)) AS load_date) FROM served_products ANTI JOIN changed USING (id)
UNION ALL
SELECT c.*, if(s.id IS NULL, 0, s.stock_quantity), s.description, (FROM run)
FROM changed c
LEFT JOIN served_products s ON s.id = c.id
