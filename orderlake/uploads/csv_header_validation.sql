WITH judged AS (
    SELECT upload_id, names,
        ['order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
            'segment', 'country', 'city', 'sales'] AS required,
        ['row_id', 'postal_code', 'product_id', 'category', 'sub_category', 'product_name']
            AS optional,
        [n FOR n IN required IF NOT list_contains(names, n)] AS missing,
        [n FOR n IN list_distinct(names) IF NOT list_contains(required || optional, n)] AS extra
    FROM upload_headers
)
SELECT upload_id,
    CASE
        WHEN upload_id NOT IN (SELECT upload_id FROM upload_lines WHERE line_no = 1) THEN 'empty'
        WHEN names IS NULL THEN 'malformed'
        WHEN list_unique(names) < len(names) THEN 'collision'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    if(len(missing) = 0, '', array_to_string(list_sort(missing), ',')) AS missing_columns,
    if(len(extra) = 0, '', array_to_string(list_sort(extra), ',')) AS extra_columns
FROM csv_uploads LEFT JOIN judged USING (upload_id)
