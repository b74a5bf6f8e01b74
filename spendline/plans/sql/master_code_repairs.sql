WITH codes AS (
    SELECT 'vendor' AS kind, lifnr AS code, netwr, false AS on_file FROM ekko
    UNION ALL SELECT 'material', matnr, netwr, false FROM ekpo
    UNION ALL SELECT 'vendor', lifnr, NULL, true FROM lfa1
    UNION ALL SELECT 'material', matnr, NULL, true FROM mara
), per_code AS (
    SELECT
        kind, code, bool_or(on_file) AS known, count(*) AS n_rows, coalesce(sum(netwr), 0) AS value,
        ltrim(translate(code, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS loose
    FROM codes
    WHERE code IS NOT NULL
    GROUP BY kind, code
)
SELECT
    kind,
    code,
    (
        SELECT CASE WHEN count(*) = 1 THEN min(m.code) END
        FROM per_code m
        WHERE m.known AND m.kind = c.kind AND m.loose = c.loose
    ) AS suggested_code,
    n_rows,
    value
FROM per_code c
WHERE NOT known
