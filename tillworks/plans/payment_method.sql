SELECT id, credit_card, cash_or_card FROM order_rows
