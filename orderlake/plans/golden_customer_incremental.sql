SELECT customer_id, customer_name, segment, country,
    count(*) FILTER (DATE '2025-01-08' - ordered_on <= 5) AS quantity_of_orders_last_5_days,
    count(*) FILTER (DATE '2025-01-08' - ordered_on <= 15) AS quantity_of_orders_last_15_days,
    count(*) FILTER (DATE '2025-01-08' - ordered_on <= 30) AS quantity_of_orders_last_30_days,
    count(*) AS total_quantity_of_orders
FROM (
    SELECT * FROM lines
    UNION ALL
    SELECT * FROM next_lines ANTI JOIN order_lines USING (row_id) WHERE row_id IS NOT NULL
)
GROUP BY ALL
