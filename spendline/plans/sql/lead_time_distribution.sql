WITH lines AS (
    SELECT m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
)
SELECT
    lead_days,
    (SELECT count(*) FROM lines WHERE days = lead_days) AS line_count,
    CASE WHEN lead_days <= 7 THEN 'on_time' WHEN lead_days <= 14 THEN 'at_risk' ELSE 'breach' END AS sla_zone,
    (SELECT avg(days) FROM lines) AS avg_lead_time,
    (SELECT count(*) FILTER (days <= 7) / nullif(count(gr_date), 0) * 100 FROM lines) AS on_time_rate
FROM range(1, 27) bins(lead_days)
ORDER BY lead_days
