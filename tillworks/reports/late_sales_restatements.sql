WITH timed AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, amount,
           make_timestamp(epoch_us(landed_at))::DATE > last_day(order_date) + 14 AS late
    FROM sale_rows
    WHERE order_date IS NOT NULL
)
SELECT month_start,
       count(*) FILTER (NOT late) AS orders_at_close, coalesce(sum(amount) FILTER (NOT late), 0) AS sales_at_close,
       count(*) FILTER (late) AS orders_after_close, coalesce(sum(amount) FILTER (late), 0) AS sales_after_close
FROM timed
GROUP BY month_start
