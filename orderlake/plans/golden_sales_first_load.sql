SELECT *, TIMESTAMP '2025-01-01 06:00:00' AS execution_datetime FROM headers
