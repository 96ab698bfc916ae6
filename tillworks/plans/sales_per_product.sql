SELECT year, product_id, sum(amount) AS sales FROM order_product_pairs GROUP BY ALL
