WITH matched AS (
    SELECT
        belnr, gjahr, r.ebeln, bldat, count(m.mblnr) AS candidates,
        max({'day': m.budat, 'mblnr': m.mblnr}) FILTER (m.budat <= bldat) AS chosen
    FROM rbkp r
    LEFT JOIN (FROM mseg WHERE bwart = '101' AND budat IS NOT NULL) m ON m.ebeln = r.ebeln
    GROUP BY ALL
)
SELECT
    belnr, gjahr, ebeln, chosen.mblnr AS mblnr, chosen.day AS gr_date, bldat - chosen.day AS lag_days,
    CASE
        WHEN bldat IS NULL THEN 'undated'
        WHEN candidates = 0 THEN 'no_receipt'
        WHEN chosen IS NULL THEN 'before_receipt'
        ELSE 'matched'
    END AS status
FROM matched
