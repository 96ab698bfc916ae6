SELECT window_start, country, count(*) AS orders, count(credit_card) AS card_orders
FROM (SELECT *, order_date - unnest(range(7))::INT AS window_start FROM located_orders WHERE order_date IS NOT NULL)
GROUP BY ALL
