-- The inserts, updates and deletes of the three shop tables.
SELECT * FROM ${audit_entries}
WHERE table_name IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS') AND operation_type IN ('I', 'U', 'D')
