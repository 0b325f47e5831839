-- The column amount without trailing fraction zeros or a lone zero before the point.
CASE WHEN amount = 0 THEN '0'
     ELSE if(amount < 0, '-', '') || rtrim(trim(abs(amount)::VARCHAR, '0'), '.') END
