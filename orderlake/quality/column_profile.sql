WITH counts AS (
    SELECT column_name, v, sum(weight)::BIGINT AS n
    FROM (
        SELECT * EXCLUDE (row_id, file_id), 1 AS weight FROM order_lines
        -- A row of nulls that counts for nothing, so that an empty table still names its columns.
        UNION ALL BY NAME
        SELECT 0 AS weight
    )
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (starts_with(v, ' ') OR ends_with(v, ' ')), 0)::BIGINT AS padded_count,
    count(v) AS distinct_count,
    min(length(v))::INTEGER AS min_length,
    max(length(v))::INTEGER AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
