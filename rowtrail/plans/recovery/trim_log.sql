SELECT * FROM audit_log WHERE change_time <= TIMESTAMP '2025-05-03 09:42:17'
