SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id, (DATE '2025-01-01' - max(ordered_on))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency, round(coalesce(sum(amount), 0), 2) AS monetary
    FROM lines
    WHERE customer_id IS NOT NULL AND ordered_on <= DATE '2025-01-01'
    GROUP BY customer_id
)
