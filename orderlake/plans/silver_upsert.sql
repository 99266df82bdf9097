SELECT row_id, order_id, ordered_on AS order_date, shipped_on AS ship_date, ship_mode, customer_id,
    customer_name, segment, country, city, postal_code, product_id, category, sub_category,
    product_name, amount AS sales, file_id,
    CASE
        WHEN count(*) OVER (PARTITION BY row_id) = 2 THEN 'replaced'
        WHEN is_next THEN 'inserted'
        ELSE 'kept'
    END AS action
FROM latest_lines
QUALIFY is_next = max(is_next) OVER (PARTITION BY row_id)
