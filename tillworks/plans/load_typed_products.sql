WITH valid AS (
    SELECT DISTINCT product_id AS id, left(product, 255) AS name, left(nullif(category, ''), 100) AS category,
           try_cast(price AS DECIMAL(10, 2)) AS price
    FROM product_rows
    WHERE product_id IS NOT NULL AND abs(price) < 100000000 AND product <> ''
      AND length(rtrim(product, ' ')) <= 255 AND length(rtrim(coalesce(category, ''), ' ')) <= 100
)
SELECT *, 0 AS stock_quantity, NULL::VARCHAR AS description, (FROM run) AS load_date
FROM valid
QUALIFY count(*) OVER (PARTITION BY id) = 1
