WITH thresholds AS (SELECT unnest([5, 15, 30, 90, 365]) AS within_days),
judged AS (
    SELECT within_days, country, segment, customer_id, file_id,
        DATE '2025-01-01' - ordered_on <= within_days AS is_recent
    FROM thresholds LEFT JOIN lines ON true
)
SELECT ['segment', 'country', 'all'][1 + grouping(country) + grouping(segment)] AS group_level,
    country, segment, within_days, count(*) FILTER (is_recent) AS line_count,
    count(DISTINCT customer_id) FILTER (is_recent) AS customers
FROM judged
GROUP BY within_days, ROLLUP (country, segment)
HAVING count(file_id) > 0 OR grouping(country) = 1
