WITH RECURSIVE identifiers AS (
    SELECT lifnr, kind, translate(replace(raw, ' ', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS value
    FROM (SELECT lifnr, 'tax' AS kind, tax_no AS raw FROM lfa1 UNION ALL SELECT lifnr, 'bank', bank_acct FROM lfa1)
    WHERE value <> ''
), links AS (
    SELECT a.lifnr AS source, b.lifnr AS linked FROM identifiers a JOIN identifiers b USING (kind, value)
), reach(lifnr, reached) AS (
    SELECT lifnr, lifnr FROM lfa1
    UNION
    SELECT lifnr, linked FROM reach JOIN links ON source = reached
)
SELECT
    lifnr, cluster_lifnr,
    count(*) OVER (PARTITION BY cluster_lifnr) AS cluster_size,
    coalesce(sum(spend) OVER (PARTITION BY cluster_lifnr), 0) AS cluster_spend
FROM (SELECT lifnr, min(reached) AS cluster_lifnr FROM reach GROUP BY lifnr)
LEFT JOIN (SELECT lifnr, sum(netwr) AS spend FROM ekko GROUP BY lifnr) USING (lifnr)
