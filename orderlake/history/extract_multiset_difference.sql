SELECT * EXCLUDE (file_id, discount) FROM order_lines_next
EXCEPT ALL
SELECT * EXCLUDE (file_id) FROM order_lines
