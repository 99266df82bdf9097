WITH visits AS (
    SELECT customer_id, ordered_on,
        date_trunc('month', min(ordered_on) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM landed
    WHERE customer_id IS NOT NULL AND ordered_on BETWEEN DATE '2023-10-01' AND DATE '2024-12-31'
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, ordered_on)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
