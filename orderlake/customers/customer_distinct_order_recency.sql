SELECT customer_id,
    count(DISTINCT order_id) FILTER (DATE '2025-01-01' - ordered_on <= 5) AS orders_last_5_days,
    count(DISTINCT order_id) FILTER (DATE '2025-01-01' - ordered_on <= 15) AS orders_last_15_days,
    count(DISTINCT order_id) FILTER (DATE '2025-01-01' - ordered_on <= 30) AS orders_last_30_days,
    count(DISTINCT order_id) AS total_orders,
    max(ordered_on) FILTER (ordered_on <= DATE '2025-01-01') AS last_order_date
FROM landed
GROUP BY customer_id
