WITH valid AS (
    SELECT DISTINCT id, customer_id, left(credit_card, 20) AS credit_card, order_date, delivery_date, cash_or_card,
           is_delivered, product_id, try_cast(quantity_product AS INT) AS quantity_product
    FROM order_rows
    WHERE id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
      AND try_cast(quantity_product AS INT) IS NOT NULL AND length(rtrim(coalesce(credit_card, ''), ' ')) <= 20
)
SELECT *, (FROM run) AS load_date FROM valid QUALIFY count(*) OVER (PARTITION BY id) = 1
