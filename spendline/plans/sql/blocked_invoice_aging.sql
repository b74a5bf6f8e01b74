SELECT
    lifnr,
    count(*) AS n_invoices,
    count(*) FILTER (bstat = 'A') AS n_blocked,
    n_blocked / n_invoices * 100 AS blocked_pct,
    coalesce(sum(r.netwr) FILTER (bstat = 'A'), 0) AS blocked_amount,
    avg(DATE '2025-12-31' - bldat) FILTER (bstat = 'A') AS avg_age_days,
    max(DATE '2025-12-31' - bldat) FILTER (bstat = 'A') AS max_age_days
FROM (SELECT DISTINCT * FROM rbkp) r JOIN ekko USING (ebeln)
WHERE lifnr IS NOT NULL
GROUP BY lifnr
HAVING n_blocked > 0
