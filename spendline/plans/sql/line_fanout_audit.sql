WITH items AS (
    SELECT
        ebeln,
        netwr,
        (SELECT count(*) FROM mseg m WHERE m.ebeln = p.ebeln AND m.ebelp = p.ebelp) AS receipts,
        (SELECT count(*) FROM rbkp r WHERE r.ebeln = p.ebeln) AS invoices
    FROM ekpo p SEMI JOIN ekko USING (ebeln)
)
SELECT
    ebeln, count(*) AS n_items, sum(receipts)::BIGINT AS n_receipts, max(invoices) AS n_invoices,
    sum(multiplier)::BIGINT AS n_lines,
    coalesce(sum(netwr::DECIMAL(38, 2) * (multiplier - 1)), 0) AS overstated_value
FROM (SELECT *, greatest(1, receipts) * greatest(1, invoices) AS multiplier FROM items)
GROUP BY ebeln
HAVING max(multiplier) > 1
