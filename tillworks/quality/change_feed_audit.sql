WITH deliveries AS (
    SELECT 'order_updates' AS feed, update_id, epoch_us(changed_at) AS micros, change_type FROM order_updates
    UNION ALL
    SELECT 'customer_updates', update_id, epoch_us(changed_at), change_type FROM customer_updates
),
delayed AS (
    SELECT *, max(micros) OVER (PARTITION BY feed ORDER BY update_id) - micros AS delay FROM deliveries
)
SELECT feed, date_trunc('month', make_timestamp(micros))::DATE AS month_start,
       count(DISTINCT update_id) AS changes,
       count(DISTINCT update_id) FILTER (change_type = 'delete') AS deletions,
       count(*) - changes AS redeliveries,
       count(DISTINCT update_id) FILTER (delay > 0) AS out_of_order,
       max(delay) / 3.6e9 AS max_delay_hours
FROM delayed
GROUP BY feed, month_start
