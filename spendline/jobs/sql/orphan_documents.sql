WITH documents AS (
    SELECT 'ekko' AS doc_table, ebeln AS doc_no, '' AS doc_item, ebeln, NULL AS ebelp FROM ekko
    UNION SELECT 'ekpo', ebeln, ebelp, ebeln, ebelp FROM ekpo
    UNION SELECT 'mseg', mblnr, zeile, ebeln, ebelp FROM mseg
    UNION SELECT 'rbkp', belnr, gjahr::VARCHAR, ebeln, NULL FROM rbkp
), explained AS (
    SELECT
        doc_table, doc_no, doc_item, ebeln,
        CASE
            WHEN ebeln IS NULL THEN 'no_order_number'
            WHEN ebeln NOT IN (SELECT ebeln FROM ekko) THEN 'unknown_order'
            WHEN doc_table IN ('ekko', 'rbkp') AND ebeln NOT IN (SELECT ebeln FROM ekpo) THEN 'no_items'
            WHEN doc_table = 'mseg' AND NOT EXISTS (FROM ekpo p WHERE p.ebeln = d.ebeln AND p.ebelp = d.ebelp)
                THEN 'unknown_item'
        END AS reason
    FROM documents d
)
SELECT * FROM explained WHERE reason IS NOT NULL
