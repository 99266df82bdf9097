SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
    string_split(customer_name, ' ')[2] AS customer_last_name, segment AS customer_segment,
    * EXCLUDE (customer_id, customer_name, segment)
FROM customer_counts
