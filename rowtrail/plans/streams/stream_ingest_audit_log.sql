SELECT * EXCLUDE (row_id), change_time::DATE AS change_day
FROM ${shop_entries}
WHERE row_id IS NOT NULL AND changed_data IS NOT NULL
