SELECT row_id, file_id, sales,
    CASE WHEN repaired_amount IS NULL THEN 'none' ELSE shape END AS reading, repaired_amount
FROM (
    SELECT *, trim(sales, ' ') AS bare,
        CASE WHEN bare SIMILAR TO '[+-]?\d+,\d\d?' THEN 'decimal_comma'
            WHEN bare SIMILAR TO '\p{Sc} ?[+-]?\d+(\.\d+)?' THEN 'currency_sign'
            WHEN bare SIMILAR TO '[+-]?\d+(\.\d+)? net' THEN 'net_suffix' END AS shape,
        CASE WHEN shape IS NOT NULL
            THEN replace(regexp_extract(bare, '[-+0-9.,]+'), ',', '.')::DOUBLE END AS repaired_amount
    FROM lines
    WHERE sales IS NOT NULL AND amount IS NULL
)
