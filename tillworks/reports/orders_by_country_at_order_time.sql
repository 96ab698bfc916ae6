WITH homes AS (
    SELECT id, epoch_us(changed_at) AS micros, update_id, if(change_type = 'delete', NULL, country) AS country
    FROM customer_updates
    UNION ALL
    SELECT id, NULL, NULL, country FROM served_customers
),
placed AS (
    SELECT year,
           (SELECT country FROM homes
            WHERE homes.id = o.customer_id AND (micros IS NULL OR make_timestamp(micros)::DATE <= o.order_date)
            ORDER BY micros DESC NULLS LAST, update_id DESC LIMIT 1) AS country,
           (SELECT country FROM homes
            WHERE homes.id = o.customer_id
            ORDER BY micros DESC NULLS LAST, update_id DESC LIMIT 1) AS country_today
    FROM order_rows o
    WHERE order_date IS NOT NULL
)
SELECT year, country, count(*) AS orders, count(*) FILTER (country IS DISTINCT FROM country_today) AS relocated_orders
FROM placed
GROUP BY ALL
