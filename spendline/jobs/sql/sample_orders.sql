WITH documents AS (
    SELECT ebeln, 'ekko' AS doc_table FROM ekko
    UNION ALL SELECT ebeln, 'ekpo' FROM ekpo
    UNION ALL SELECT ebeln, 'mseg' FROM mseg
    UNION ALL SELECT ebeln, 'rbkp' FROM rbkp
)
SELECT
    ebeln,
    count(*) FILTER (doc_table = 'ekko') AS n_headers, count(*) FILTER (doc_table = 'ekpo') AS n_items,
    count(*) FILTER (doc_table = 'mseg') AS n_receipts, count(*) FILTER (doc_table = 'rbkp') AS n_invoices
FROM documents
WHERE ('0x' || left(md5('gr:' || ebeln), 8))::BIGINT % 100 < 87
GROUP BY ebeln
