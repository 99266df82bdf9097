SELECT row_id, order_id, ordered_on AS order_date, file_id, discount
FROM (SELECT * FROM lines UNION ALL SELECT * FROM next_lines)
