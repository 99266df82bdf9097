SELECT upload_id, line_no,
    nullif(fields[list_position(names, 'order_id')], '') AS order_id,
    nullif(fields[list_position(names, 'order_date')], '') AS order_date,
    nullif(fields[list_position(names, 'ship_date')], '') AS ship_date,
    nullif(fields[list_position(names, 'ship_mode')], '') AS ship_mode,
    nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
    nullif(fields[list_position(names, 'customer_name')], '') AS customer_name,
    nullif(fields[list_position(names, 'segment')], '') AS segment,
    nullif(fields[list_position(names, 'country')], '') AS country,
    nullif(fields[list_position(names, 'city')], '') AS city,
    nullif(fields[list_position(names, 'sales')], '') AS sales
FROM upload_lines JOIN upload_headers USING (upload_id)
WHERE line_no > 1 AND len(fields) = len(names) AND list_unique(names) = len(names)
    AND list_has_all(names, ['order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id',
        'customer_name', 'segment', 'country', 'city', 'sales'])
