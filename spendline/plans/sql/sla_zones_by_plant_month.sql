WITH lines AS (
    SELECT k.werks, k.bedat, m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
)
SELECT
    werks,
    date_trunc('month', bedat)::DATE AS month,
    count(*) FILTER (days IS NULL) AS open_lines,
    count(*) FILTER (days <= 7) AS on_time_lines,
    count(*) FILTER (days BETWEEN 8 AND 14) AS at_risk_lines,
    count(*) FILTER (days > 14) AS breach_lines,
    open_lines / count(*) * 100 AS open_pct,
    on_time_lines / nullif(count(days), 0) * 100 AS on_time_pct
FROM lines
WHERE werks IS NOT NULL AND bedat IS NOT NULL
GROUP BY 1, 2
