SELECT
    printf('50%08d', doc_seq) AS mblnr, ebeln, ebelp, matnr, menge, '101' AS bwart,
    bedat + lead_days AS budat, ekpo.werks
FROM (SELECT DISTINCT * FROM deliveries)
JOIN ekko USING (ebeln)
JOIN ekpo USING (ebeln)
