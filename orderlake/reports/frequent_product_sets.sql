WITH contents AS (
    SELECT DISTINCT order_id, product_id AS item FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) AS n, greatest(3, ceil(n / 2000)) AS needed FROM contents),
singles AS (
    SELECT order_id, item, [item] AS items FROM contents
    QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT needed FROM total)
),
pairs AS (
    SELECT order_id, b.item, a.items || b.items AS grown
    FROM singles a JOIN singles b USING (order_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM total)
),
triples AS (
    SELECT order_id, b.item, a.grown || b.items AS grown
    FROM pairs a JOIN singles b USING (order_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.grown, b.item) >= (SELECT needed FROM total)
),
quadruples AS (
    SELECT order_id, b.item, a.grown || b.items AS grown
    FROM triples a JOIN singles b USING (order_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.grown, b.item) >= (SELECT needed FROM total)
)
SELECT array_to_string(grown, ',') AS products, len(grown)::INTEGER AS set_size,
    count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY grown
