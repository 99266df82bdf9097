WITH holders AS (
    SELECT * EXCLUDE (file_id), list(DISTINCT file_id) AS file_ids FROM order_lines GROUP BY ALL
),
sizes AS (
    SELECT file_id, count(*) AS n FROM (SELECT unnest(file_ids) AS file_id FROM holders) GROUP BY ALL
),
shared AS (
    SELECT later, earlier, count(*) AS n
    FROM (
        SELECT later, unnest(file_ids) AS earlier
        FROM (SELECT unnest(file_ids) AS later, file_ids FROM holders)
    )
    WHERE earlier < later
    GROUP BY ALL
)
SELECT later AS file_id, min(earlier) AS original_file_id, shared.n AS line_count,
    arg_min(original.n, earlier) = shared.n AS is_complete
FROM shared
JOIN sizes own ON own.file_id = later AND own.n = shared.n
JOIN sizes original ON original.file_id = earlier
GROUP BY later, shared.n
