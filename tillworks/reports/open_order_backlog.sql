WITH usable AS (
    SELECT * FROM located_orders
    WHERE order_date IS NOT NULL AND (delivery_text IS NULL OR delivery_date >= order_date)
),
calendar AS (
    SELECT country, unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS report_day
    FROM (SELECT DISTINCT country FROM usable)
)
SELECT c.country, report_day,
       count(*) FILTER (order_date = report_day) AS placed,
       count(*) FILTER (delivery_date = report_day) AS delivered,
       count(*) FILTER (order_date <= report_day AND coalesce(delivery_date > report_day, true)) AS open_orders
FROM calendar c
JOIN usable u ON u.country IS NOT DISTINCT FROM c.country
GROUP BY ALL
