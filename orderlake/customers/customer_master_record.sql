SELECT customer_id,
    any_value(customer_name ORDER BY ordered_on DESC, file_id DESC, customer_name DESC)
        AS customer_name,
    any_value(segment ORDER BY ordered_on DESC, file_id DESC, segment DESC) AS segment,
    any_value(country ORDER BY ordered_on DESC, file_id DESC, country DESC) AS country,
    count(DISTINCT [customer_name, segment, country]) AS variants,
    count(*) AS line_count
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
