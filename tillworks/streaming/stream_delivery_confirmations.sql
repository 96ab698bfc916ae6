SELECT o.id, landed_at, min(changed_at) AS confirmed_at,
       if(min(changed_at) IS NULL, 'unconfirmed', 'confirmed') AS status
FROM raw_orders o
LEFT JOIN order_updates u
       ON u.id = o.id AND u.change_type <> 'delete' AND u.delivery_date IS NOT NULL
      AND epoch_us(changed_at) - epoch_us(landed_at) BETWEEN 0 AND 336 * 3600000000
WHERE o.id IS NOT NULL AND o.delivery_date IS NULL
GROUP BY ALL
