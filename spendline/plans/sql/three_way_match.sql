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
SELECT status, count(ebeln) AS po_count, count(ebeln) / nullif((SELECT count(*) FROM ekko), 0) * 100 AS share_pct
FROM (VALUES ('fully_processed'), ('gr_no_invoice'), ('open_po')) every_status(status)
LEFT JOIN statuses USING (status)
GROUP BY status
ORDER BY status
