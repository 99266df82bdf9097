WITH counts AS (
    SELECT d::DATE AS order_date, count(ordered_on) AS line_count
    FROM generate_series(DATE '2023-10-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t (d)
    LEFT JOIN lines ON ordered_on = d::DATE
    GROUP BY d
)
SELECT today.order_date, today.line_count, median(earlier.line_count) AS expected,
    CASE
        WHEN today.line_count > 2 * expected THEN 'high'
        WHEN today.line_count < expected / 2 THEN 'low'
        ELSE 'ok'
    END AS verdict
FROM counts today JOIN counts earlier ON today.order_date - earlier.order_date IN (7, 14, 21, 28)
WHERE today.order_date >= DATE '2023-10-29'
GROUP BY today.order_date, today.line_count
