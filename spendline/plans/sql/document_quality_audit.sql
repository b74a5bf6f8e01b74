WITH breaches(rule, doc_table, bad_rows) AS (
    SELECT 'order_undated', 'ekko', count(*) FROM ekko WHERE bedat IS NULL
    UNION ALL SELECT 'order_without_items', 'ekko', count(*) FROM ekko ANTI JOIN ekpo USING (ebeln)
    UNION ALL SELECT 'order_unknown_vendor', 'ekko', count(*) FROM ekko ANTI JOIN lfa1 USING (lifnr)
    UNION ALL SELECT 'item_without_order', 'ekpo', count(*) FROM ekpo ANTI JOIN ekko USING (ebeln)
    UNION ALL SELECT 'item_value_mismatch', 'ekpo', count(*)
        FROM ekpo WHERE netwr <> netpr::DECIMAL(38, 2) * menge
    UNION ALL SELECT 'item_plant_mismatch', 'ekpo', count(*)
        FROM ekpo JOIN ekko USING (ebeln) WHERE ekpo.werks <> ekko.werks
    UNION ALL SELECT 'receipt_repeated', 'mseg', count(*) - count(DISTINCT (mblnr, zeile)) FROM mseg
    UNION ALL SELECT 'receipt_without_item', 'mseg', count(*) FROM mseg ANTI JOIN ekpo USING (ebeln, ebelp)
    UNION ALL SELECT 'receipt_before_order', 'mseg', count(*)
        FROM mseg JOIN ekko USING (ebeln) WHERE budat < bedat
    UNION ALL SELECT 'invoice_repeated', 'rbkp', count(*) - count(DISTINCT (belnr, gjahr)) FROM rbkp
    UNION ALL SELECT 'invoice_without_order', 'rbkp', count(*) FROM rbkp ANTI JOIN ekko USING (ebeln)
    UNION ALL SELECT 'invoice_without_receipt', 'rbkp', count(*)
        FROM rbkp SEMI JOIN ekko USING (ebeln) ANTI JOIN mseg USING (ebeln)
), sizes(doc_table, checked_rows) AS (
    SELECT 'ekko', count(*) FROM ekko
    UNION ALL SELECT 'ekpo', count(*) FROM ekpo
    UNION ALL SELECT 'mseg', count(*) FROM mseg
    UNION ALL SELECT 'rbkp', count(*) FROM rbkp
)
SELECT rule, checked_rows, bad_rows FROM breaches JOIN sizes USING (doc_table)
