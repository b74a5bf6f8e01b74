SELECT
    printf('51%08d', doc_seq) AS belnr, ebeln, gr_date + lag_days AS bldat, gr_date + lag_days AS budat,
    TRY_CAST(round(netwr::DECIMAL(30, 2) * factor, 2) AS DECIMAL(18, 2)) AS netwr, waers, bstat
FROM (SELECT DISTINCT * FROM billings)
JOIN ekko USING (ebeln)
JOIN (SELECT ebeln, min(budat) AS gr_date FROM mseg GROUP BY ebeln) USING (ebeln)
