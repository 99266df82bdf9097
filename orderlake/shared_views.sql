-- Views of the archived tables that the statements beside the queries build on.
WITH extracts AS NOT MATERIALIZED (
    SELECT false AS is_next, * FROM order_lines
    UNION ALL BY NAME
    SELECT true AS is_next, * FROM order_lines_next
),
parsed AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN order_date SIMILAR TO '\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered_on,
        CASE WHEN ship_date SIMILAR TO '\d\d/\d\d/\d{4}' AND ship_date NOT LIKE '%0000'
            THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped_on,
        CASE WHEN sales SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) END AS amount,
        nullif(regexp_extract(split_part(order_date, '/', 3), '^\d+$'), '') AS year,
        regexp_replace(nullif(regexp_extract(split_part(order_date, '/', 2), '^\d+$'), ''),
            '^(\d)$', '0\1') AS month,
        regexp_replace(nullif(regexp_extract(split_part(order_date, '/', 1), '^\d+$'), ''),
            '^(\d)$', '0\1') AS day
    FROM extracts
),
-- Every row of the current extract, then the distinct rows of either extract.
landed AS (SELECT * FROM parsed WHERE NOT is_next),
lines AS (SELECT DISTINCT * FROM landed),
next_lines AS (SELECT DISTINCT * FROM parsed WHERE is_next),
-- Per extract, the newest version of each line.
latest_lines AS (
    SELECT * FROM parsed
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_next, row_id
        ORDER BY file_id DESC, order_id DESC, order_date DESC, ship_date DESC, ship_mode DESC,
            customer_id DESC, customer_name DESC, segment DESC, country DESC, city DESC,
            postal_code DESC, product_id DESC, category DESC, sub_category DESC,
            product_name DESC, sales DESC
    ) = 1
),
-- The order header of every row, then the distinct ones of the current extract and the history.
line_headers AS (
    SELECT is_next, file_id, order_id, ordered_on AS order_date, shipped_on AS shipment_date,
        ship_mode AS shipment_mode, city, year, month, day
    FROM parsed
),
headers AS (SELECT DISTINCT * EXCLUDE (is_next, file_id) FROM line_headers WHERE NOT is_next),
stored_headers AS (
    SELECT DISTINCT order_id, order_date, shipment_date, shipment_mode, city, year, month, day
    FROM order_history
),
-- The layers of a run on CSV files, where empty text has become null.
csv_bronze AS (
    SELECT is_next, row_id, file_id, ordered_on, shipped_on, amount,
        nullif(COLUMNS(* EXCLUDE (is_next, row_id, file_id, ordered_on, shipped_on, amount)), '')
    FROM parsed
),
csv_silver AS (SELECT DISTINCT * FROM csv_bronze),
csv_headers AS (
    SELECT DISTINCT is_next, order_id, ordered_on AS order_date, shipped_on AS shipment_date,
        ship_mode AS shipment_mode, city, year, month, day
    FROM csv_silver
),
csv_new_headers AS (
    SELECT * EXCLUDE (is_next) FROM csv_headers WHERE NOT is_next
    EXCEPT
    SELECT * FROM stored_headers
),
csv_customers AS (
    SELECT DISTINCT is_next, customer_id, customer_name, segment, country FROM csv_silver
),
customer_counts AS (
    SELECT customer_id, customer_name, segment, country,
        count(*) FILTER (DATE '2025-01-01' - ordered_on <= 5) AS quantity_of_orders_last_5_days,
        count(*) FILTER (DATE '2025-01-01' - ordered_on <= 15) AS quantity_of_orders_last_15_days,
        count(*) FILTER (DATE '2025-01-01' - ordered_on <= 30) AS quantity_of_orders_last_30_days,
        count(*) AS total_quantity_of_orders
    FROM lines
    GROUP BY ALL
),
-- The non-empty lines of the uploads; fields is null for a malformed one.
upload_lines AS (
    SELECT upload_id, line_no::INTEGER AS line_no, raw_line,
        CASE WHEN ',' || raw_line SIMILAR TO '(,("([^"]|"")*"|[^",]*))+' THEN [
            CASE WHEN f LIKE ',"%' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
            FOR f IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)')
        ] END AS fields
    FROM (
        SELECT upload_id, unnest(pieces) AS raw_line, generate_subscripts(pieces, 1) AS line_no
        FROM (
            SELECT upload_id,
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS pieces
            FROM csv_uploads
        )
    )
    WHERE raw_line <> ''
),
upload_headers AS (
    SELECT upload_id, fields AS raw_names,
        [regexp_replace(lower(f), '[ -]', '_', 'g') FOR f IN fields] AS names
    FROM upload_lines
    WHERE line_no = 1 AND fields IS NOT NULL
)
