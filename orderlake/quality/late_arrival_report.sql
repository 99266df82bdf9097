SELECT delay_days, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
    SELECT file_id, (landed_at::DATE - ordered_on)::INTEGER AS delay_days
    FROM lines JOIN landing_files USING (file_id)
    WHERE ordered_on IS NOT NULL
)
GROUP BY delay_days
