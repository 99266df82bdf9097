WITH lapsed AS (
    SELECT customer_id FROM csv_silver
    WHERE NOT is_next AND replace(customer_id, ' ', '') <> ''
    GROUP BY customer_id
    HAVING DATE '2025-01-01' - max(ordered_on) > 365
),
erased_orders AS (
    SELECT order_id FROM csv_silver
    WHERE NOT is_next AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING bool_and(coalesce(customer_id IN (FROM lapsed), false))
),
stored AS (
    SELECT 'bronze' AS table_name, split_part(order_date, '/', 3) AS y,
        split_part(order_date, '/', 2) AS m, split_part(order_date, '/', 1) AS d,
        customer_id IN (FROM lapsed) AS erased
    FROM csv_bronze WHERE NOT is_next
    UNION ALL
    SELECT 'silver', year, month, day, customer_id IN (FROM lapsed) FROM csv_silver WHERE NOT is_next
    UNION ALL
    SELECT 'golden_sales', year, month, day, order_id IN (FROM erased_orders)
    FROM (FROM order_history UNION ALL BY NAME FROM csv_new_headers)
    UNION ALL
    SELECT 'golden_customer', NULL, NULL, NULL, customer_id IN (FROM lapsed)
    FROM csv_customers WHERE NOT is_next
)
SELECT table_name, nullif(y, '') AS year, nullif(m, '') AS month, nullif(d, '') AS day,
    count(*) AS rows_before, count(*) FILTER (erased IS NOT TRUE) AS rows_after
FROM stored
GROUP BY ALL
