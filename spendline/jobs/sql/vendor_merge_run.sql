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
), members AS (
    SELECT *, row_number() OVER by_rank AS rank, first_value(lifnr) OVER by_rank AS survivor
    FROM lfa1
    JOIN (SELECT lifnr, min(reached) AS firm FROM reach GROUP BY lifnr) USING (lifnr)
    LEFT JOIN (SELECT lifnr, count(*) AS n_orders FROM ekko GROUP BY lifnr) USING (lifnr)
    LEFT JOIN (SELECT lifnr, count(*) AS n_drafts FROM order_drafts GROUP BY lifnr) USING (lifnr)
    LEFT JOIN (SELECT lifnr, count(*) AS n_payments FROM payments GROUP BY lifnr) USING (lifnr)
    WINDOW by_rank AS (PARTITION BY firm ORDER BY n_orders DESC NULLS LAST, lifnr)
)
SELECT
    m.survivor AS lifnr,
    count(*) AS n_members,
    first(m.name ORDER BY m.rank) FILTER (replace(m.name, ' ', '') <> '') AS name,
    first(m.tax_no ORDER BY m.rank) FILTER (replace(m.tax_no, ' ', '') <> '') AS tax_no,
    first(m.bank_acct ORDER BY m.rank) FILTER (replace(m.bank_acct, ' ', '') <> '') AS bank_acct,
    first(parent.survivor ORDER BY m.rank) FILTER (parent.survivor <> m.survivor) AS parent_lifnr,
    first(terms.net_days ORDER BY m.rank) FILTER (terms.lifnr IS NOT NULL) AS net_days,
    coalesce(sum(m.n_orders), 0)::BIGINT AS n_orders,
    coalesce(sum(m.n_drafts), 0)::BIGINT AS n_drafts,
    coalesce(sum(m.n_payments), 0)::BIGINT AS n_payments
FROM members m
LEFT JOIN members parent ON parent.lifnr = m.parent_lifnr
LEFT JOIN payment_terms terms ON terms.lifnr = m.lifnr
GROUP BY m.survivor
