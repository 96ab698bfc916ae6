WITH aged AS (
    SELECT gender, customer_id, amount,
           floor((strftime(order_date, '%Y%m%d')::INT - strftime(birthday, '%Y%m%d')::INT) / 10000)::INT AS age
    FROM sale_rows s
    LEFT JOIN served_customers c ON c.id = s.customer_id
)
SELECT gender, if(age BETWEEN 0 AND 109, age // 10 * 10, NULL) AS age_band,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers, sum(amount) AS sales
FROM aged
GROUP BY ALL
