WITH totals AS (
    SELECT year, category, product_id, sum(amount) AS sales FROM sale_rows WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT year, category,
       row_number() OVER (PARTITION BY year, category ORDER BY sales DESC, product_id)::INT AS sales_rank,
       product_id, sales, sum(sales) OVER (PARTITION BY year, category) AS category_sales
FROM totals
QUALIFY sales_rank <= 10
