SELECT 'ekko' AS doc_table, ebeln AS doc_no, ebeln, NULL AS ebelp, bedat AS doc_date, NULL AS menge, netwr FROM ekko
UNION ALL SELECT 'ekpo', ebeln, ebeln, ebelp, NULL, menge, netwr FROM ekpo
UNION ALL SELECT 'mseg', mblnr, ebeln, ebelp, budat, menge, NULL FROM mseg
UNION ALL SELECT 'rbkp', belnr, ebeln, NULL, bldat, NULL, netwr FROM rbkp
