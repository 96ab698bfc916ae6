WITH buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_date) AS frequency, sum(amount) AS monetary
    FROM sale_rows
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND order_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
