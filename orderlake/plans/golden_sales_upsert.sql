WITH target AS (
    SELECT order_id, struct_pack(order_date, shipment_date, shipment_mode, city) AS before
    FROM order_history
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY execution_datetime DESC, order_date DESC, shipment_date DESC, shipment_mode DESC,
            city DESC
    ) = 1
),
incoming AS (
    SELECT order_id, struct_pack(order_date, shipment_date, shipment_mode, city) AS after
    FROM line_headers
    WHERE order_id IS NOT NULL AND NOT is_next
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_id DESC, order_date DESC, shipment_date DESC, shipment_mode DESC, city DESC
    ) = 1
)
SELECT order_id, unnest(coalesce(after, before)),
    CASE
        WHEN before IS NULL THEN 'inserted'
        WHEN after IS NULL THEN 'kept'
        WHEN before IS DISTINCT FROM after THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM target FULL JOIN incoming USING (order_id)
