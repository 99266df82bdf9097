SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id, file_id)), ''), file_id,
    TIMESTAMP '2025-01-01 06:00:00' AS execution_datetime,
    nullif(split_part(order_date, '/', 3), '') AS year,
    nullif(split_part(order_date, '/', 2), '') AS month,
    nullif(split_part(order_date, '/', 1), '') AS day
FROM order_lines
