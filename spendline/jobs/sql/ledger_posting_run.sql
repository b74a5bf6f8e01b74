WITH receipts AS (
    SELECT ebeln, budat, m.menge::DECIMAL(20, 0) * netpr * CASE bwart WHEN '101' THEN 1 WHEN '102' THEN -1 END AS value
    FROM (SELECT DISTINCT * FROM mseg) m JOIN ekpo USING (ebeln, ebelp)
), invoices AS (
    SELECT DISTINCT * FROM rbkp
), paid AS (
    SELECT ebeln, paid_on, coalesce(amount, 0)::DECIMAL(28, 2) AS cash, coalesce(discount, 0) AS discount
    FROM (SELECT DISTINCT * FROM payments) LEFT JOIN invoices USING (belnr, gjahr)
), journal(ebeln, posted_on, account, amount) AS (
    SELECT ebeln, budat, 'stock', value FROM receipts
    UNION ALL SELECT ebeln, budat, 'clearing', -value FROM receipts
    UNION ALL SELECT ebeln, budat, 'clearing', netwr FROM invoices
    UNION ALL SELECT ebeln, budat, 'payables', -netwr FROM invoices
    UNION ALL SELECT ebeln, paid_on, 'payables', cash + discount FROM paid
    UNION ALL SELECT ebeln, paid_on, 'bank', -cash FROM paid
    UNION ALL SELECT ebeln, paid_on, 'discounts', -discount FROM paid
), months AS (
    SELECT
        coalesce(werks, '(none)') AS werks, account, date_trunc('month', posted_on)::DATE AS month,
        count(*) AS n_lines, sum(greatest(amount, 0)) AS debit, sum(greatest(-amount, 0)) AS credit
    FROM journal LEFT JOIN ekko USING (ebeln)
    WHERE posted_on IS NOT NULL AND amount <> 0
    GROUP BY 1, 2, 3
)
SELECT *, sum(debit - credit) OVER (PARTITION BY werks, account ORDER BY month) AS balance
FROM months
