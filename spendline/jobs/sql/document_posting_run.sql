WITH orders AS (
    SELECT ebeln, value
    FROM ekko LEFT JOIN (SELECT ebeln, coalesce(sum(netwr), 0) AS value FROM ekpo GROUP BY ebeln) USING (ebeln)
), receipts AS (
    SELECT ebeln FROM mseg
    UNION ALL SELECT ebeln FROM (SELECT DISTINCT * FROM deliveries) JOIN orders USING (ebeln) JOIN ekpo USING (ebeln)
), invoices AS (
    SELECT ebeln, netwr FROM rbkp
    UNION ALL SELECT ebeln, TRY_CAST(round(value * factor, 2) AS DECIMAL(18, 2))
        FROM (SELECT DISTINCT * FROM billings) JOIN orders USING (ebeln) SEMI JOIN receipts USING (ebeln)
), afterwards AS (
    SELECT
        *,
        CASE
            WHEN n_receipts IS NULL THEN 'open_po'
            WHEN n_invoices IS NULL THEN 'gr_no_invoice'
            ELSE 'fully_processed'
        END AS status
    FROM orders
    LEFT JOIN (SELECT ebeln, count(*) AS n_receipts FROM receipts GROUP BY ebeln) USING (ebeln)
    LEFT JOIN (SELECT ebeln, count(*) AS n_invoices, sum(netwr) AS billed FROM invoices GROUP BY ebeln) USING (ebeln)
)
SELECT
    status, count(ebeln) AS po_count, coalesce(sum(value), 0) AS po_value,
    coalesce(sum(n_receipts), 0)::BIGINT AS receipt_rows, coalesce(sum(n_invoices), 0)::BIGINT AS invoice_rows,
    coalesce(sum(billed), 0) AS invoiced_amount
FROM (VALUES ('fully_processed'), ('gr_no_invoice'), ('open_po')) every_status(status)
LEFT JOIN afterwards USING (status)
GROUP BY status
