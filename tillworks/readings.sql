-- How the raw tables are read: which texts are days and numbers, and what a product, a sale and a change are.
WITH days AS (
    SELECT text, try_strptime(text, '%m/%d/%Y')::DATE AS day
    FROM (
        SELECT unnest([order_date, delivery_date]) AS text FROM raw_orders
        UNION SELECT unnest([order_date, delivery_date]) FROM order_updates
        UNION SELECT birthday FROM raw_customers
        UNION SELECT birthday FROM customer_updates
    )
    WHERE regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(text, '/0000')
),
order_rows AS (
    SELECT id, customer_id, credit_card,
           o.order_date AS order_text, o.delivery_date AS delivery_text,
           placed.day AS order_date, delivered.day AS delivery_date, year(placed.day)::INT AS year,
           if(credit_card IS NULL, 'cash', 'card') AS cash_or_card,
           if(o.delivery_date IS NULL, 0, 1) AS is_delivered,
           o.product.product_id AS product_id, o.product.quantity AS quantity_product, landed_at
    FROM raw_orders o
    LEFT JOIN days placed ON placed.text = o.order_date
    LEFT JOIN days delivered ON delivered.text = o.delivery_date
),
staged_order_rows AS (
    SELECT id, customer_id, credit_card, order_date::VARCHAR AS order_date,
           delivery_date::VARCHAR AS delivery_date, cash_or_card, is_delivered, product_id, quantity_product
    FROM order_rows
),
latest_order_rows AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies
    FROM order_rows
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY landed_at DESC, quantity_product DESC NULLS LAST, product_id DESC NULLS LAST,
                 customer_id DESC NULLS LAST, order_text DESC NULLS LAST, delivery_text DESC NULLS LAST,
                 credit_card DESC NULLS LAST
    )
),
product_loads AS (
    SELECT id AS id_text, price AS price_text, category, sub_category, product,
           if(regexp_full_match(id, ' *[+-]?[0-9]+ *'), try_cast(trim(id, ' ') AS BIGINT), NULL) AS product_id,
           if(regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *'),
              try_cast(try_cast(trim(price, ' ') AS DECIMAL(38, 2)) AS DECIMAL(18, 2)), NULL) AS price,
           loaded_at
    FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM product_history)
),
product_rows AS (
    SELECT * EXCLUDE (loaded_at) FROM product_loads WHERE loaded_at IS NULL
),
staged_product_rows AS (
    SELECT nullif(id, '') AS id, nullif(category, '') AS category, nullif(sub_category, '') AS sub_category,
           nullif(product, '') AS product, nullif(price, '') AS price
    FROM raw_products
),
catalogue AS (
    SELECT product_id, min(category) AS category, min(sub_category) AS sub_category, min(price) AS price
    FROM product_rows
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
sale_rows AS (
    SELECT *, price::DECIMAL(38, 2) * quantity_product AS amount FROM order_rows JOIN catalogue USING (product_id)
),
order_product_pairs AS (
    SELECT *, price::DECIMAL(38, 2) * quantity_product AS amount FROM order_rows JOIN product_rows USING (product_id)
),
located_orders AS (
    SELECT o.*, c.country FROM order_rows o LEFT JOIN served_customers c ON c.id = o.customer_id
),
customer_rows AS (
    SELECT c.* REPLACE (days.day AS birthday), c.birthday AS birthday_text,
           c.birthday IS NOT NULL AND days.day IS NULL AS unreadable,
           coalesce(greatest(
               length(rtrim(first_name, ' ')) - 255, length(rtrim(last_name, ' ')) - 255,
               length(rtrim(email, ' ')) - 255, length(rtrim(gender, ' ')) - 50, length(rtrim(phone, ' ')) - 50,
               length(rtrim(country, ' ')) - 100, length(rtrim(city, ' ')) - 100,
               length(rtrim(company, ' ')) - 100, length(rtrim(department_comp, ' ')) - 100,
               length(rtrim(job, ' ')) - 100
           ) > 0, false) AS overlong
    FROM raw_customers c
    LEFT JOIN days ON days.text = c.birthday
),
fitting_customers AS (
    SELECT id, left(first_name, 255) AS first_name, left(last_name, 255) AS last_name, left(email, 255) AS email,
           left(gender, 50) AS gender, left(phone, 50) AS phone, left(country, 100) AS country,
           left(city, 100) AS city, birthday, left(company, 100) AS company,
           left(department_comp, 100) AS department_comp, left(job, 100) AS job
    FROM customer_rows
    WHERE NOT unreadable AND NOT overlong
),
last_order_changes AS (
    SELECT id, customer_id, credit_card, placed.day AS order_date, delivered.day AS delivery_date,
           if(credit_card IS NULL, 'cash', 'card') AS cash_or_card,
           if(u.delivery_date IS NULL, 0, 1) AS is_delivered,
           u.product.product_id AS product_id, u.product.quantity AS quantity_product, change_type
    FROM order_updates u
    LEFT JOIN days placed ON placed.text = u.order_date
    LEFT JOIN days delivered ON delivered.text = u.delivery_date
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC)
),
last_customer_changes AS (
    SELECT u.* REPLACE (days.day AS birthday)
    FROM customer_updates u
    LEFT JOIN days ON days.text = u.birthday
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC)
),
run AS (
    SELECT TIMESTAMP '2025-01-01 00:00:00' AS run_time
)
