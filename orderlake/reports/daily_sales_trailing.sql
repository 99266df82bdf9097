WITH daily AS (SELECT sub_category, ordered_on, count(*) AS n, sum(amount) AS a FROM lines GROUP BY ALL),
series AS (
    SELECT sub_category,
        unnest(generate_series(DATE '2023-10-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
            AS order_date
    FROM (SELECT DISTINCT sub_category FROM order_lines)
)
SELECT series.sub_category, order_date,
    coalesce(sum(n) FILTER (ordered_on = order_date), 0)::BIGINT AS line_count,
    coalesce(sum(a) FILTER (ordered_on = order_date), 0) AS amount,
    coalesce(sum(a) FILTER (ordered_on >= order_date - 5), 0) AS amount_last_5_days,
    coalesce(sum(a) FILTER (ordered_on >= order_date - 15), 0) AS amount_last_15_days,
    coalesce(sum(a), 0) AS amount_last_30_days
FROM series LEFT JOIN daily
    ON series.sub_category IS NOT DISTINCT FROM daily.sub_category
    AND ordered_on BETWEEN order_date - 30 AND order_date
GROUP BY series.sub_category, order_date
