SELECT * EXCLUDE (is_next, file_id) FROM line_headers WHERE is_next
EXCEPT
SELECT * FROM stored_headers
