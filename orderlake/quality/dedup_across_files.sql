SELECT * EXCLUDE (file_id), min(file_id) AS first_file_id, count(DISTINCT file_id) AS file_count,
    count(*) AS copies
FROM order_lines
GROUP BY ALL
