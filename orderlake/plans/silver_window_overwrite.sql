SELECT row_id, order_id, ordered_on AS order_date, amount AS sales, file_id
FROM (
    SELECT * FROM lines
    WHERE ordered_on IS NULL OR ordered_on NOT BETWEEN DATE '2024-12-01' AND DATE '2025-01-07'
    UNION ALL
    SELECT * FROM next_lines
)
