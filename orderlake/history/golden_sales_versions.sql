SELECT * EXCLUDE (valid_from), (dense_rank() OVER by_time)::INTEGER AS version_no, valid_from,
    min(valid_from) OVER (
        by_time RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS valid_to
FROM (
    SELECT order_id, order_date, shipment_date, shipment_mode, city, year, month, day,
        min(execution_datetime) AS valid_from
    FROM order_history
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
WINDOW by_time AS (PARTITION BY order_id ORDER BY valid_from)
