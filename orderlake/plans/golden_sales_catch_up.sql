WITH batches AS (
    SELECT DISTINCT h.* EXCLUDE (is_next, file_id),
        date_trunc('quarter', landed_at)::DATE AS quarter_start
    FROM line_headers h JOIN landing_files USING (file_id)
    WHERE NOT is_next
),
marked AS (
    SELECT quarter_start, quarter_start = min(quarter_start) OVER (
        PARTITION BY order_id, order_date, shipment_date, shipment_mode, city, year, month, day
    ) AS is_new
    FROM batches
)
SELECT quarter_start, count(*) AS offered, count(*) FILTER (is_new) AS appended,
    (sum(count(*) FILTER (is_new)) OVER (ORDER BY quarter_start))::BIGINT AS total_rows
FROM marked
GROUP BY quarter_start
