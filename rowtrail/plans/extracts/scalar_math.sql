SELECT order_id, ${printed_amount} AS amount_text, (amount::DECIMAL(30, 2) * 100)::BIGINT AS cents,
       cents % 100 AS odd_cents, round(amount::DECIMAL(30, 2) * 1.05, 2)::DECIMAL(20, 2) AS raised_amount
FROM shop_orders
