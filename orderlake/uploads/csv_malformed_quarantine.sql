SELECT upload_id, line_no,
    CASE
        WHEN names IS NULL THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) < len(names) THEN 'too_few_fields'
        WHEN len(fields) > len(names) THEN 'too_many_fields'
    END AS reason,
    raw_line
FROM upload_lines LEFT JOIN upload_headers USING (upload_id)
WHERE reason IS NOT NULL
