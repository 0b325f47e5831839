SELECT c_custkey AS emp_id,
       CASE WHEN isfinite(c_acctbal) AND c_acctbal >= 0 AND c_nationkey >= 0
            THEN (1 + c_nationkey / 100) * 12 * c_acctbal END AS reward
FROM customer
