WITH orders AS (
    SELECT TRY_CAST(ebeln AS BIGINT) AS number FROM ekko WHERE regexp_full_match(ebeln, '45[0-9]{8}')
), items AS (
    SELECT TRY_CAST(ebeln AS BIGINT) AS number FROM ekpo WHERE regexp_full_match(ebeln, '45[0-9]{8}')
), gaps AS (
    SELECT number + 1 AS low, lead(number) OVER (ORDER BY number) - 1 AS high FROM orders QUALIFY low <= high
)
SELECT
    low::VARCHAR AS first_missing, high::VARCHAR AS last_missing, high - low + 1 AS n_missing,
    (SELECT count(*) FROM items WHERE number BETWEEN low AND high) AS orphan_items
FROM gaps
