SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY amount DESC, product_id))::INTEGER AS position,
    product_id, amount, line_count
FROM (
    SELECT country, product_id, round(sum(amount), 2) AS amount, count(*) AS line_count
    FROM lines
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
        AND DATE '2025-01-01' - ordered_on BETWEEN 0 AND 30
    GROUP BY country, product_id
)
QUALIFY position <= 10
