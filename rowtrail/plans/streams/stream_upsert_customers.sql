SELECT * FROM ${upsert_customers}
