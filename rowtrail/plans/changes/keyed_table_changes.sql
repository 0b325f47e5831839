SELECT id, if(id = 1, 150, val) AS val
FROM (SELECT l_orderkey AS id, l_extendedprice AS val FROM lineitem UNION ALL VALUES (1, 100), (2, 200))
WHERE id != 10000
