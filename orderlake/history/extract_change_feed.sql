WITH compared AS (
    SELECT row_id, o.row_id IS NOT NULL AS was_there, n.row_id IS NOT NULL AS is_there,
        o.ordered_on, if(is_there, n.order_id, o.order_id) AS order_id,
        concat_ws(',',
            if(o.order_id IS DISTINCT FROM n.order_id, 'order_id', NULL),
            if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
            if(o.ship_date IS DISTINCT FROM n.ship_date, 'ship_date', NULL),
            if(o.ship_mode IS DISTINCT FROM n.ship_mode, 'ship_mode', NULL),
            if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
            if(o.customer_name IS DISTINCT FROM n.customer_name, 'customer_name', NULL),
            if(o.segment IS DISTINCT FROM n.segment, 'segment', NULL),
            if(o.country IS DISTINCT FROM n.country, 'country', NULL),
            if(o.city IS DISTINCT FROM n.city, 'city', NULL),
            if(o.postal_code IS DISTINCT FROM n.postal_code, 'postal_code', NULL),
            if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
            if(o.category IS DISTINCT FROM n.category, 'category', NULL),
            if(o.sub_category IS DISTINCT FROM n.sub_category, 'sub_category', NULL),
            if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
            if(o.sales IS DISTINCT FROM n.sales, 'sales', NULL)
        ) AS differing
    FROM (SELECT * FROM latest_lines WHERE NOT is_next) o
    FULL JOIN (SELECT * FROM latest_lines WHERE is_next) n USING (row_id)
)
SELECT row_id,
    CASE
        WHEN NOT was_there THEN 'insert'
        WHEN is_there AND differing <> '' THEN 'update'
        WHEN NOT is_there AND ordered_on BETWEEN DATE '2024-12-01' AND DATE '2025-01-07'
            THEN 'delete'
    END AS change_type,
    order_id, CASE WHEN was_there AND is_there THEN differing END AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
