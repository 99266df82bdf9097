SELECT *, count(*) OVER (PARTITION BY upload_id, clean_name) > 1 AS collides,
    clean_name IN ('file_path', 'execution_datetime') AS reserved
FROM (
    SELECT upload_id, generate_subscripts(names, 1)::INTEGER AS position,
        unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM upload_headers
)
