WITH copies AS (SELECT *, count(*) AS n FROM landed GROUP BY ALL)
SELECT file_id, file_name, coalesce(sum(n), 0)::BIGINT AS landed_rows, count(n) AS silver_rows,
    landed_rows - silver_rows AS repeats_removed,
    count(order_date) FILTER (ordered_on IS NULL) AS bad_order_dates,
    count(ship_date) FILTER (shipped_on IS NULL) AS bad_ship_dates,
    count(sales) FILTER (copies.amount IS NULL) AS bad_amounts,
    coalesce(sum(copies.amount), 0) AS amount
FROM landing_files FULL JOIN copies USING (file_id)
GROUP BY file_id, file_name
