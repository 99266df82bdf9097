-- A delivery that gains a part is loaded again as a whole.
WITH bronze AS (
    SELECT * EXCLUDE (is_next), bool_or(is_next) OVER (PARTITION BY file_id) AS is_new
    FROM csv_bronze
),
silver AS (SELECT DISTINCT * FROM bronze),
golden AS (
    SELECT * EXCLUDE (is_next), bool_and(is_next) AS is_new FROM csv_headers GROUP BY ALL
)
SELECT 'bronze' AS table_name, count(*) AS row_count, count(*) FILTER (is_new) AS rows_this_run,
    count(DISTINCT order_id) AS order_ids, count(DISTINCT customer_id) AS customer_ids
FROM bronze
UNION ALL
SELECT 'silver', count(*), count(*) FILTER (is_new),
    count(DISTINCT order_id), count(DISTINCT customer_id)
FROM silver
UNION ALL
SELECT 'golden_sales', count(*), count(*) FILTER (is_new), count(DISTINCT order_id), NULL
FROM golden
UNION ALL
SELECT 'golden_customer', count(*), count(*), NULL, count(DISTINCT customer_id)
FROM (SELECT DISTINCT * EXCLUDE (is_next) FROM csv_customers)
