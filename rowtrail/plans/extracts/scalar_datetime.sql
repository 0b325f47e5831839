SELECT log_id, strftime(action_time, '%Y-%m-%d %H:%M:%S') AS time_text, date_trunc('hour', action_time) AS hour_start,
       ceil((epoch_us(TIMESTAMP '2025-06-01') - epoch_us(action_time)) / 1000)::BIGINT AS offset_ms
FROM students_log
