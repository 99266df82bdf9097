WITH cells AS (
    SELECT source_table, unnest(cell) AS value, generate_subscripts(cell, 1)::INTEGER AS position
    FROM (
        SELECT 'order_lines' AS source_table, list_value(*COLUMNS(*)) AS cell
        FROM (SELECT nullif(COLUMNS(* EXCLUDE (file_id))::VARCHAR, '') FROM order_lines)
        UNION ALL
        SELECT 'order_lines_next', list_value(*COLUMNS(*))
        FROM (SELECT nullif(COLUMNS(* EXCLUDE (file_id))::VARCHAR, '') FROM order_lines_next)
    )
),
deliveries AS (
    SELECT if(is_next, 'order_lines_next', 'order_lines') AS source_table,
        count(DISTINCT file_id) AS files
    FROM extracts
    GROUP BY ALL
),
measured AS (
    SELECT source_table, position, any_value(files) AS files, any_value(name) AS name,
        count(*) AS row_count, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS texts, count(DISTINCT whole) AS wholes,
        count(DISTINCT number) AS numbers, count(*) FILTER (value = name) > 0 AS holds_name,
        coalesce(sum(length(value)), 0)::BIGINT AS text_length,
        CASE
            WHEN count(value) = 0 OR count(number) < count(value) THEN 'string'
            WHEN count(whole) < count(value) THEN 'double'
            WHEN count(try_cast(whole AS INTEGER)) < count(value) THEN 'bigint'
            ELSE 'int'
        END AS data_type
    FROM (
        SELECT *,
            ['Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
                'Customer Name', 'Segment', 'Country', 'City', 'Postal Code', 'Product ID',
                'Category', 'Sub-Category', 'Product Name', 'Sales', 'Discount'][position] AS name,
            CASE WHEN value SIMILAR TO '[+-]?\d+' THEN try_cast(value AS BIGINT) END AS whole,
            CASE WHEN value SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
                AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number
        FROM cells JOIN deliveries USING (source_table)
    )
    GROUP BY source_table, position
)
SELECT source_table, 'inferred' AS read_mode, position, name AS column_name, data_type, row_count,
    null_count,
    CASE data_type WHEN 'string' THEN texts WHEN 'double' THEN numbers ELSE wholes END
        AS distinct_count,
    CASE WHEN data_type = 'string' THEN text_length END AS text_length
FROM measured
UNION ALL
SELECT source_table, 'bare', position, '_c' || (position - 1), 'string', row_count + files,
    null_count, texts + if(holds_name, 0, 1), text_length + files * length(name)
FROM measured
