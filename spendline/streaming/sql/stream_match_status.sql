WITH receipts AS (
    SELECT ebeln, min(entered_at) AS received_at FROM mseg GROUP BY ebeln
), invoices AS (
    SELECT ebeln, min(entered_at) AS billed_at, count(*) AS n, sum(netwr) AS amount
    FROM (SELECT DISTINCT * FROM rbkp)
    GROUP BY ebeln
)
SELECT
    ebeln,
    CASE
        WHEN received_at IS NULL THEN 'open_po'
        WHEN billed_at IS NULL THEN 'gr_no_invoice'
        ELSE 'fully_processed'
    END AS status,
    coalesce(n, 0) AS n_invoices,
    coalesce(amount, 0) AS invoiced_amount,
    CASE WHEN status = 'fully_processed' THEN greatest(entered_at, received_at, billed_at) END AS completed_at
FROM ekko LEFT JOIN receipts USING (ebeln) LEFT JOIN invoices USING (ebeln)
