WITH trimmed AS (
    SELECT *, trim(credit_card, ' ') AS card FROM order_rows
)
SELECT o.id, sha256('demo-salt:' || customer_id) AS customer_key,
       lpad(if(length(card) > 4, right(card, 4), ''), length(card)::INT, '*') AS masked_card, country,
       (year(birthday) // 10 * 10)::INT AS birth_decade, order_date, product_id, quantity_product
FROM trimmed o
LEFT JOIN served_customers c ON c.id = o.customer_id
