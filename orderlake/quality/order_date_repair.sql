WITH lost AS (
    SELECT row_id, file_id, order_date,
        regexp_replace(trim(order_date, ' '), ' \d\d:\d\d$', '') AS bare,
        bare SIMILAR TO '\d\d?/\d\d?/\d{4}' AND bare NOT LIKE '%0000' AS slashed,
        bare SIMILAR TO '\d{4}-\d\d?-\d\d?' AND bare NOT LIKE '0000%' AS dashed,
        CASE WHEN slashed THEN try_strptime(bare, '%d/%m/%Y') END AS day_first,
        CASE WHEN dashed THEN try_strptime(bare, '%Y-%m-%d') END AS iso,
        CASE WHEN slashed THEN try_strptime(bare, '%m/%d/%Y') END AS month_first
    FROM lines
    WHERE order_date IS NOT NULL AND ordered_on IS NULL
)
SELECT row_id, file_id, order_date,
    CASE
        WHEN day_first IS NOT NULL THEN 'day_first'
        WHEN iso IS NOT NULL THEN 'iso'
        WHEN month_first IS NOT NULL THEN 'month_first'
        ELSE 'none'
    END AS reading,
    coalesce(day_first, iso, month_first)::DATE AS repaired_date
FROM lost
