WITH landed AS (
    SELECT *, make_timestamp(epoch_us(landed_at))::DATE AS landing_day FROM order_rows
)
SELECT landing_day, count(*) AS row_count,
       count(*) FILTER (
           id IS NULL OR customer_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity_product IS NULL
       ) AS invalid_rows,
       count(*) FILTER (landing_day - order_date > 30) AS late_rows,
       max(landing_day - order_date)::INT AS max_lag_days, invalid_rows * 20 > row_count AS alert
FROM landed
GROUP BY landing_day
