WITH monthly AS (
    SELECT date_trunc('month', ordered_on)::DATE AS order_month, country, segment, category,
        count(*) AS line_count, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT m.*, earlier.amount AS previous_amount
FROM monthly m LEFT JOIN monthly earlier
    ON earlier.order_month + INTERVAL 1 MONTH = m.order_month
    AND earlier.country IS NOT DISTINCT FROM m.country
    AND earlier.segment IS NOT DISTINCT FROM m.segment
    AND earlier.category IS NOT DISTINCT FROM m.category
