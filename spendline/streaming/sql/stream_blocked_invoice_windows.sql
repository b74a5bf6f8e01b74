SELECT
    entered_at::DATE - days_back::INTEGER AS window_start,
    count(*) AS n_invoices,
    coalesce(sum(netwr), 0) AS invoiced_amount,
    count(*) FILTER (bstat = 'A') AS n_blocked,
    coalesce(sum(netwr) FILTER (bstat = 'A'), 0) AS blocked_amount,
    n_blocked / n_invoices * 100 AS blocked_pct
FROM (SELECT *, unnest(range(7)) AS days_back FROM (SELECT DISTINCT * FROM rbkp))
GROUP BY 1
