-- DuckDB's levenshtein counts bytes, so the characters of each pair are first recoded as one byte each.
WITH names AS (
    SELECT
        lifnr,
        regexp_replace(
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z0-9[:^ascii:]]', '', 'g'
        ) AS plain
    FROM lfa1
    WHERE length(plain) >= 8
), pairs AS (
    SELECT a.lifnr AS lifnr_a, b.lifnr AS lifnr_b, a.plain AS x, b.plain AS y
    FROM names a JOIN names b ON a.lifnr < b.lifnr AND abs(length(a.plain) - length(b.plain)) <= 2
    WHERE levenshtein(a.plain, b.plain) <= 8
)
SELECT
    lifnr_a, lifnr_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(x, '')], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN string_split(y, '')], '')
    ) AS distance
FROM (SELECT *, list_distinct(string_split(x || y, '')) AS alphabet FROM pairs)
WHERE distance <= 2
