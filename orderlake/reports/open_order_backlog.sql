WITH orders_now AS (
    SELECT min(order_date) AS opens,
        CASE WHEN count(shipment_date) = count(*) THEN greatest(max(shipment_date), opens) END
            AS closes
    FROM (
        SELECT * FROM order_history
        WHERE order_id IS NOT NULL
        QUALIFY execution_datetime = max(execution_datetime) OVER (PARTITION BY order_id)
    )
    GROUP BY order_id
),
spells AS (SELECT opens, closes, count(*) AS n FROM orders_now GROUP BY ALL)
SELECT d::DATE AS calendar_date,
    coalesce(sum(n) FILTER (opens = d), 0)::BIGINT AS opened,
    coalesce(sum(n) FILTER (closes = d), 0)::BIGINT AS closed,
    coalesce(sum(n) FILTER (closes IS NULL OR closes > d), 0)::BIGINT AS backlog
FROM generate_series(DATE '2023-07-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t (d)
LEFT JOIN spells ON opens <= d
GROUP BY d
