WITH uses AS (
    SELECT trim(credit_card, ' ') AS card, order_date, id, customer_id FROM order_rows WHERE card <> ''
)
SELECT d.card, d.order_date, count(DISTINCT id) AS orders_7d, count(DISTINCT customer_id) AS customers_7d
FROM (SELECT DISTINCT card, order_date FROM uses) d
JOIN uses u ON u.card = d.card AND d.order_date - u.order_date BETWEEN 0 AND 6
GROUP BY ALL
HAVING orders_7d >= 10 OR customers_7d >= 3
