WITH bronze AS (
    SELECT row_id AS "Row ID", order_id AS "Order ID", order_date AS "Order Date",
        ship_date AS "Ship Date", ship_mode AS "Ship Mode", customer_id AS "Customer ID",
        customer_name AS "Customer Name", segment AS "Segment", country AS "Country",
        city AS "City", postal_code AS "Postal Code", product_id AS "Product ID",
        category AS "Category", sub_category AS "Sub-Category", product_name AS "Product Name",
        sales AS "Sales", 'set' AS file_path, 'set' AS execution_datetime,
        nullif(split_part(order_date, '/', 3), '') AS year,
        nullif(split_part(order_date, '/', 2), '') AS month,
        nullif(split_part(order_date, '/', 1), '') AS day
    FROM csv_bronze WHERE NOT is_next
),
silver AS (
    SELECT row_id, order_id, ordered_on AS order_date, shipped_on AS ship_date, ship_mode,
        customer_id, customer_name, segment, country, city, postal_code, product_id, category,
        sub_category, product_name, amount AS sales, 'set' AS file_path,
        'set' AS execution_datetime, year, month, day
    FROM csv_silver WHERE NOT is_next
),
golden_sales AS (
    SELECT * FROM order_history
    UNION ALL BY NAME
    SELECT *, 'set' AS path_file, TIMESTAMP '2025-01-01 06:00:00' AS execution_datetime
    FROM csv_new_headers
),
golden_customer AS (
    SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
        string_split(customer_name, ' ')[2] AS customer_last_name, segment AS customer_segment,
        country, 0 AS quantity_of_orders_last_5_days, 0 AS quantity_of_orders_last_15_days,
        0 AS quantity_of_orders_last_30_days, 0 AS total_quantity_of_orders, 'set' AS file_path,
        'set' AS execution_datetime
    FROM csv_customers WHERE NOT is_next
),
filled AS (
    SELECT 'bronze' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM bronze)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'silver', * FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM silver)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'golden_sales', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM golden_sales)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
    UNION ALL
    SELECT 'golden_customer', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM golden_customer)
    UNPIVOT (n FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
)
SELECT table_name, column_name,
    CASE
        WHEN column_name IN ('Row ID', 'row_id') OR column_name LIKE '%quantity%' THEN 'bigint'
        WHEN column_name IN ('order_date', 'ship_date', 'shipment_date') THEN 'date'
        WHEN column_name = 'sales' THEN 'double'
        WHEN column_name = 'execution_datetime' THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    row_count, row_count - n AS null_count
FROM filled
