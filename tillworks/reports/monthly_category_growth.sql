WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(amount) AS sales
    FROM sale_rows
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.category, m.month_start, m.sales,
       sum(m.sales) OVER (PARTITION BY m.category, year(m.month_start) ORDER BY m.month_start) AS sales_year_to_date,
       p.sales AS sales_prior_year,
       if(p.sales > 0, (m.sales - p.sales)::DOUBLE / p.sales::DOUBLE, NULL) AS growth
FROM months m
LEFT JOIN months p ON p.category IS NOT DISTINCT FROM m.category AND p.month_start + INTERVAL 1 YEAR = m.month_start
