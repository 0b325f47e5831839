SELECT 'CUSTOMERS' AS source_table, c.*, TIMESTAMP '2025-06-01' AS exported_at FROM shop_customers c
