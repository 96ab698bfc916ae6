SELECT year, category, count(id) AS quantity, sum(amount) AS sales FROM order_product_pairs GROUP BY ALL
