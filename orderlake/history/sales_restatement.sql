SELECT date_trunc('month', ordered_on)::DATE AS order_month,
    count(*) FILTER (NOT is_next) AS lines_before,
    count(*) FILTER (stays) AS lines_after,
    coalesce(sum(amount) FILTER (NOT is_next), 0) AS amount_before,
    coalesce(sum(amount) FILTER (stays), 0) AS amount_after
FROM (
    SELECT *, is_next OR (
        row_id NOT IN (SELECT row_id FROM latest_lines WHERE is_next)
        AND (ordered_on BETWEEN DATE '2024-12-01' AND DATE '2025-01-07') IS NOT TRUE
    ) AS stays
    FROM latest_lines
)
GROUP BY ALL
