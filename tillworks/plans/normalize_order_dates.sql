SELECT id, order_text AS raw_order_date, delivery_text AS raw_delivery_date,
       order_date::VARCHAR AS order_date, delivery_date::VARCHAR AS delivery_date
FROM order_rows
