WITH closing AS (
    SELECT product_id, make_timestamp(epoch_us(loaded_at))::DATE AS day, price
    FROM product_loads
    WHERE loaded_at IS NOT NULL AND product_id IS NOT NULL AND price IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, day ORDER BY loaded_at DESC, price)
),
repriced AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY day) AS previous_price
    FROM closing
    QUALIFY price IS DISTINCT FROM previous_price
)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to,
       price, previous_price
FROM repriced
