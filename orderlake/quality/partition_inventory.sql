SELECT year, month, day, count(*) AS line_count, count(*) - count(ordered_on) AS undated_lines,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) > 3 * median(count(*)) OVER () AS oversized
FROM lines
GROUP BY year, month, day
