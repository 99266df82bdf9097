SELECT shipment_mode, city, count(*) AS shipments, count(*) - count(usable) AS unusable,
    avg(usable) AS mean_days,
    list_sort(list(usable))[(count(usable) + 1) // 2]::INTEGER AS median_days,
    list_sort(list(usable))[(count(usable) * 9 + 9) // 10]::INTEGER AS p90_days
FROM (
    SELECT DISTINCT order_id, order_date, shipment_date, shipment_mode, city,
        CASE WHEN shipment_date - order_date BETWEEN 0 AND 60
            THEN shipment_date - order_date END AS usable
    FROM order_history
)
GROUP BY shipment_mode, city
