WITH items AS (
    SELECT ebeln, string_agg(ebelp, ',' ORDER BY ebelp) AS list, sum(netwr) AS amount FROM ekpo GROUP BY ebeln
), receipts AS (
    SELECT ebeln, string_agg(mblnr || '/' || zeile, ',' ORDER BY ebelp, mblnr, zeile) AS list
    FROM (SELECT DISTINCT * FROM mseg) SEMI JOIN ekpo USING (ebeln, ebelp)
    GROUP BY ebeln
), invoices AS (
    SELECT ebeln, string_agg(belnr || '/' || gjahr, ',' ORDER BY gjahr, belnr) AS list, sum(netwr) AS amount
    FROM (SELECT DISTINCT * FROM rbkp)
    GROUP BY ebeln
)
SELECT
    ebeln,
    coalesce(items.list, '') AS item_list,
    coalesce(receipts.list, '') AS receipt_list,
    coalesce(invoices.list, '') AS invoice_list,
    coalesce(items.amount, 0) AS item_value,
    coalesce(invoices.amount, 0) AS invoiced_amount
FROM ekko LEFT JOIN items USING (ebeln) LEFT JOIN receipts USING (ebeln) LEFT JOIN invoices USING (ebeln)
