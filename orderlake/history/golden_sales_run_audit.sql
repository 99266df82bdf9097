SELECT execution_datetime, count(*) AS rows_appended, count(*) FILTER (copy_no = 1) AS new_headers,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(DISTINCT [year, month, day]) AS partitions_touched,
    (sum(count(*)) OVER (ORDER BY execution_datetime))::BIGINT AS total_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_date, shipment_date, shipment_mode, city, year, month, day
        ORDER BY execution_datetime
    ) AS copy_no
    FROM order_history
)
GROUP BY execution_datetime
