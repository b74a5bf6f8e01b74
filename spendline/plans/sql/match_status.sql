WITH statuses AS (
    SELECT
        ebeln,
        CASE
            WHEN NOT EXISTS (FROM mseg m WHERE m.ebeln = k.ebeln) THEN 'open_po'
            WHEN NOT EXISTS (FROM rbkp r WHERE r.ebeln = k.ebeln) THEN 'gr_no_invoice'
            ELSE 'fully_processed'
        END AS status
    FROM ekko k
)
SELECT ebeln, status FROM statuses
