SELECT *, 'not_loaded' AS status FROM (SELECT * FROM headers EXCEPT SELECT * FROM stored_headers)
UNION ALL
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM order_lines) THEN 'superseded' ELSE 'gone' END
FROM (SELECT * FROM stored_headers EXCEPT SELECT * FROM headers)
