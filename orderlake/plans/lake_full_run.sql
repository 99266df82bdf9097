SELECT 'bronze' AS table_name, count(*) AS row_count, count(*) AS rows_this_run,
    count(DISTINCT order_id) AS order_ids, count(DISTINCT customer_id) AS customer_ids
FROM csv_bronze WHERE NOT is_next
UNION ALL
SELECT 'silver', count(*), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM csv_silver WHERE NOT is_next
UNION ALL
SELECT 'golden_sales', count(*), count(*) FILTER (this_run), count(DISTINCT order_id), NULL
FROM (
    SELECT order_id, execution_datetime = TIMESTAMP '2025-01-01 06:00:00' AS this_run
    FROM order_history
    UNION ALL
    SELECT order_id, true FROM csv_new_headers
)
UNION ALL
SELECT 'golden_customer', count(*), count(*), NULL, count(DISTINCT customer_id)
FROM csv_customers WHERE NOT is_next
