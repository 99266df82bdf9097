SELECT order_id, count(*) AS line_count, count(DISTINCT [order_date]) AS order_dates,
    count(DISTINCT [ship_date]) AS ship_dates, count(DISTINCT [ship_mode]) AS ship_modes,
    count(DISTINCT [city]) AS cities, count(DISTINCT [customer_id]) AS customers
FROM lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING greatest(order_dates, ship_dates, ship_modes, cities, customers) > 1
