SELECT year, product_id, sum(amount) AS sales
FROM order_product_pairs
GROUP BY ALL
ORDER BY year NULLS LAST, sales DESC NULLS FIRST, product_id
