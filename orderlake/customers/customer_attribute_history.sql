WITH states AS (
    SELECT customer_id, customer_name, segment, country, ordered_on AS valid_from
    FROM lines
    WHERE customer_id IS NOT NULL AND ordered_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ordered_on
        ORDER BY file_id DESC, customer_name DESC, segment DESC, country DESC
    ) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY [customer_name, segment, country] IS DISTINCT FROM
        lag([customer_name, segment, country]) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM changes
