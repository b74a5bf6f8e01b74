WITH layouts(doc_table, n_fields, order_at, date_at, second_date_at, quantity_at, price_at, value_at) AS (
    VALUES
        ('ekko', 8, 1, 6, NULL, NULL, NULL, 7),
        ('ekpo', 9, 1, NULL, NULL, 5, 7, 8),
        ('mseg', 8, 2, 7, NULL, 5, NULL, NULL),
        ('rbkp', 7, 2, 3, 4, NULL, NULL, 5)
), checked AS (
    SELECT
        *,
        CASE
            WHEN n_fields IS NULL THEN 'unknown_table'
            WHEN len(fields) IS DISTINCT FROM n_fields THEN 'field_count'
            WHEN fields[1] = '' OR (doc_table = 'ekpo' AND fields[2] = '') THEN 'missing_key'
            WHEN NOT regexp_full_match(fields[quantity_at], '(-?[0-9]{1,18})?')
                OR list_bool_or([
                    NOT regexp_full_match(amount, '(-?[0-9]{1,16}(\.[0-9]{1,2})?)?')
                    FOR amount IN [fields[price_at], fields[value_at]]
                ])
                OR list_bool_or([
                    day <> '' AND (length(day) <> 10 OR TRY_CAST(day AS DATE)::VARCHAR IS DISTINCT FROM day)
                    FOR day IN [fields[date_at], fields[second_date_at]]
                ])
                THEN 'bad_value'
            ELSE 'ok'
        END AS verdict,
        CASE WHEN verdict = 'ok' THEN [nullif(field, '') FOR field IN fields] END AS good
    FROM (SELECT DISTINCT *, string_split(payload, '|') AS fields FROM extract_lines)
    LEFT JOIN layouts USING (doc_table)
)
SELECT
    record_id, doc_table, verdict, good[1] AS doc_no, good[order_at] AS ebeln, good[date_at]::DATE AS doc_date,
    good[quantity_at]::BIGINT AS menge, good[value_at]::DECIMAL(18, 2) AS netwr
FROM checked
