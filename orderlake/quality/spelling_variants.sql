SELECT column_name, raw_value,
    first_value(raw_value) OVER (
        PARTITION BY column_name, lower(trim(raw_value, ' ')) ORDER BY row_count DESC, raw_value
    ) AS usual_value,
    row_count
FROM (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM order_lines
    UNPIVOT (raw_value FOR column_name IN (ship_mode, city, customer_name, segment, country))
    GROUP BY ALL
)
QUALIFY raw_value <> usual_value
