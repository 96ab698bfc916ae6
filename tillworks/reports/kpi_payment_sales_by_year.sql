SELECT year, cash_or_card, sum(amount) AS sales
FROM order_product_pairs
GROUP BY ALL
ORDER BY year DESC NULLS FIRST, sales DESC NULLS FIRST, cash_or_card
