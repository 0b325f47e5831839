SELECT unnest(['CUSTOMERS', 'ORDERS', 'ORDER_ITEMS']) AS table_name
