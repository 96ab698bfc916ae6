WITH versions AS (
    SELECT DISTINCT update_id, id, changed_at, change_type <> 'delete' AS live, customer_id, credit_card,
           order_date, delivery_date, product.product_id, product.quantity
    FROM order_updates
    UNION ALL
    SELECT NULL, id, NULL, true, customer_id, credit_card, order_text, delivery_text, product_id, quantity_product
    FROM latest_order_rows
),
compared AS (
    SELECT update_id, id, changed_at, live, coalesce(lag(live) OVER history, false) AS was_live,
           lag(delivery_date) OVER history IS NULL AS was_waiting,
           concat_ws(',',
               if(customer_id IS DISTINCT FROM lag(customer_id) OVER history, 'customer_id', NULL),
               if(credit_card IS DISTINCT FROM lag(credit_card) OVER history, 'credit_card', NULL),
               if(order_date IS DISTINCT FROM lag(order_date) OVER history, 'order_date', NULL),
               if(delivery_date IS DISTINCT FROM lag(delivery_date) OVER history, 'delivery_date', NULL),
               if(product_id IS DISTINCT FROM lag(product_id) OVER history, 'product_id', NULL),
               if(quantity IS DISTINCT FROM lag(quantity) OVER history, 'quantity_product', NULL)
           ) AS differences
    FROM versions
    WINDOW history AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT update_id, id, changed_at,
       CASE WHEN live AND NOT was_live THEN 'created'
            WHEN was_live AND NOT live THEN 'cancelled'
            WHEN NOT live OR differences = '' THEN 'none'
            WHEN differences = 'delivery_date' AND was_waiting THEN 'delivered'
            ELSE 'amended' END AS effect,
       if(effect IN ('delivered', 'amended'), differences, NULL) AS changed_columns
FROM compared
WHERE update_id IS NOT NULL
