SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS execution_datetime
FROM (SELECT * FROM headers EXCEPT SELECT * FROM stored_headers)
UNION ALL BY NAME
SELECT * EXCLUDE (path_file) FROM order_history
