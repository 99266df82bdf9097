SELECT DISTINCT order_id, order_date, shipment_date, shipment_mode, city, year, month, day,
    execution_datetime
FROM order_history
WHERE order_id IS NOT NULL AND execution_datetime <= TIMESTAMP '2024-07-01 00:00:00'
QUALIFY execution_datetime = max(execution_datetime) OVER (PARTITION BY order_id)
