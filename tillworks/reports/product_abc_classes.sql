WITH totals AS (
    SELECT product_id, sum(amount) AS sales FROM sale_rows GROUP BY ALL HAVING sum(amount) > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS sales_rank, sum(sales) OVER best AS running, sum(sales) OVER () AS total
    FROM totals
    WINDOW best AS (ORDER BY sales DESC, product_id)
)
SELECT product_id, sales, sales_rank, running::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (running - sales) * 5 < total * 4 THEN 'A'
            WHEN (running - sales) * 20 < total * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
