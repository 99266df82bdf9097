WITH files AS (
    SELECT upload_id, names,
        string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS pieces
    FROM csv_uploads
    JOIN upload_headers USING (upload_id)
    WHERE list_unique(names) = len(names) AND list_has_all(names, ['order_id', 'order_date',
        'ship_date', 'ship_mode', 'customer_id', 'customer_name', 'segment', 'country', 'city',
        'sales'])
),
-- From each line with an odd number of quotes to the next.
stretches AS (
    SELECT upload_id, line_no AS first_no,
        lead(line_no) OVER (PARTITION BY upload_id ORDER BY line_no) AS last_no
    FROM upload_lines
    WHERE line_no > 1 AND (length(raw_line) - length(replace(raw_line, '"', ''))) % 2 = 1
),
stretch_texts AS (
    SELECT upload_id, names, first_no, last_no,
        array_to_string(pieces[first_no:last_no], chr(10)) AS whole,
        if(last_no < len(pieces), regexp_replace(whole, '\r$', ''), whole) AS raw_text
    FROM stretches JOIN files USING (upload_id)
),
sound_stretches AS (
    SELECT *, [
        CASE WHEN f LIKE ',"%' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
        FOR f IN regexp_extract_all(',' || raw_text, ',("([^"]|"")*"|[^",]*)')
    ] AS fields
    FROM stretch_texts
    WHERE ',' || raw_text SIMILAR TO '(,("([^"]|"")*"|[^",]*))+'
        AND len(regexp_extract_all(',' || raw_text, ',("([^"]|"")*"|[^",]*)')) = len(names)
),
-- Of stretches that share their end lines, every second is a record.
chains AS (
    SELECT *, max(head) OVER (PARTITION BY upload_id ORDER BY first_no) AS chain
    FROM (
        SELECT *, nullif(first_no, lag(last_no) OVER (PARTITION BY upload_id ORDER BY first_no)) AS head
        FROM sound_stretches
    )
),
spanning AS (
    SELECT * FROM chains
    QUALIFY row_number() OVER (PARTITION BY upload_id, chain ORDER BY first_no) % 2 = 1
),
records AS (
    SELECT upload_id, raw_text, fields FROM spanning
    UNION ALL
    SELECT upload_id, raw_line, fields FROM upload_lines AS l
    WHERE (line_no > 1 OR upload_id NOT IN (SELECT upload_id FROM files)) AND NOT EXISTS (
        FROM spanning AS s WHERE s.upload_id = l.upload_id AND line_no BETWEEN first_no AND last_no
    )
),
named AS (
    SELECT upload_id, raw_text, fields, names, [
        nullif(fields[list_position(names, n)], '')
        FOR n IN ['row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id',
            'customer_name', 'segment', 'country', 'city', 'postal_code', 'product_id', 'category',
            'sub_category', 'product_name', 'sales']
    ] AS found
    FROM records LEFT JOIN files USING (upload_id)
),
judged AS (
    SELECT upload_id, raw_text,
        CASE
            WHEN names IS NULL THEN 'bad_header'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN found[1] IS NOT NULL AND (found[1] NOT SIMILAR TO '[+-]?\d+'
                OR try_cast(found[1] AS BIGINT) IS NULL) THEN 'bad_row_id'
        END AS reason,
        if(reason IS NULL, found, NULL) AS v
    FROM named
)
SELECT upload_id, try_cast(v[1] AS BIGINT) AS row_id, v[2] AS order_id, v[3] AS order_date,
    v[4] AS ship_date, v[5] AS ship_mode, v[6] AS customer_id, v[7] AS customer_name,
    v[8] AS segment, v[9] AS country, v[10] AS city, v[11] AS postal_code, v[12] AS product_id,
    v[13] AS category, v[14] AS sub_category, v[15] AS product_name, v[16] AS sales,
    nullif(split_part(v[3], '/', 3), '') AS year,
    nullif(split_part(v[3], '/', 2), '') AS month,
    nullif(split_part(v[3], '/', 1), '') AS day,
    reason, if(reason IS NULL, NULL, raw_text) AS raw_text
FROM judged
