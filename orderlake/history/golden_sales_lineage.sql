SELECT traced.*, file_name AS first_file_name
FROM (
    SELECT * EXCLUDE (is_next, file_id), count(*) AS source_rows,
        count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id,
        max(file_id) AS last_file_id
    FROM line_headers
    WHERE NOT is_next
    GROUP BY ALL
) traced
LEFT JOIN landing_files ON file_id = first_file_id
