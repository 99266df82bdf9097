WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, postal_code,
        regexp_replace(lower(customer_name), '[ \x{A0}]', '', 'g') AS name_key
    FROM order_lines
    WHERE trim(customer_id, ' ') <> ''
),
links AS (
    SELECT customer_id AS here, min(customer_id) OVER (PARTITION BY name_key, postal_code) AS there
    FROM addresses
    WHERE name_key <> '' AND postal_code <> ''
),
steps AS (SELECT here, there FROM links UNION SELECT there, here FROM links),
-- A cluster's lowest id has no lower neighbour, and reaches all others through higher ids.
reach AS (
    SELECT customer_id AS origin, customer_id FROM addresses
    WHERE customer_id NOT IN (SELECT here FROM steps WHERE there < here)
    UNION
    SELECT origin, there FROM reach JOIN steps ON here = customer_id WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reach GROUP BY customer_id)
