SELECT row_id, order_id, file_id, year, month, day
FROM lines
WHERE year = '2024' AND month IN ('01', '02', '03')
