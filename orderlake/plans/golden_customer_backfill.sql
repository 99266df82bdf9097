WITH runs AS (
    SELECT run_time, run_time::DATE AS run_date
    FROM generate_series(
        TIMESTAMP '2024-01-01 06:00:00', TIMESTAMP '2025-01-01 06:00:00', INTERVAL 1 MONTH
    ) AS t (run_time)
)
SELECT run_date, customer_id, customer_name, segment, country,
    count(*) FILTER (run_date - ordered_on <= 5) AS quantity_of_orders_last_5_days,
    count(*) FILTER (run_date - ordered_on <= 15) AS quantity_of_orders_last_15_days,
    count(*) FILTER (run_date - ordered_on <= 30) AS quantity_of_orders_last_30_days,
    count(*) AS total_quantity_of_orders
FROM lines JOIN landing_files USING (file_id) JOIN runs ON landed_at < run_time
GROUP BY ALL
