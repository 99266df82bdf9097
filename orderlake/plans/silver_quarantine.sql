SELECT row_id, file_id, order_id, customer_id, order_date, ship_date, sales,
    concat_ws(',',
        CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'no_order_id' END,
        CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'no_customer_id' END,
        CASE WHEN ordered_on IS NULL THEN 'bad_order_date' END,
        CASE WHEN ship_date IS NOT NULL AND shipped_on IS NULL THEN 'bad_ship_date' END,
        CASE WHEN shipped_on < ordered_on THEN 'ships_before_order' END,
        CASE WHEN amount IS NULL THEN 'bad_amount' END
    ) AS reasons
FROM lines
WHERE reasons <> ''
