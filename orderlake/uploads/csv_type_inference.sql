WITH cells AS (
    SELECT upload_id, line_no, generate_subscripts(fields, 1)::INTEGER AS position,
        unnest(raw_names) AS column_name, unnest(fields) AS cell
    FROM upload_lines JOIN upload_headers USING (upload_id)
    WHERE len(fields) = len(raw_names)
),
valued AS (SELECT *, CASE WHEN line_no > 1 THEN nullif(cell, '') END AS v FROM cells)
SELECT upload_id, position, column_name, count(v) AS filled_values,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(v AS INTEGER)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'int'
        WHEN count(try_cast(v AS BIGINT)) FILTER (v SIMILAR TO '[+-]?\d+') THEN 'bigint'
        WHEN count(*) FILTER (
            v SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            AND isfinite(try_cast(v AS DOUBLE))
        ) THEN 'double'
        ELSE 'string'
    END AS data_type
FROM valued
GROUP BY upload_id, position, column_name
