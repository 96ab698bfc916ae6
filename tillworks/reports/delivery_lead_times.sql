WITH leads AS (
    SELECT *, if(delivery_date >= order_date, delivery_date - order_date, NULL)::INT AS lead_days FROM located_orders
)
SELECT country, year, count(*) AS orders, count(*) - count(delivery_text) AS undelivered,
       count(lead_days) AS timed, avg(lead_days) AS mean_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(count(lead_days) + 1) // 2] AS median_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(count(lead_days) * 95 + 99) // 100] AS p95_days
FROM leads
GROUP BY ALL
