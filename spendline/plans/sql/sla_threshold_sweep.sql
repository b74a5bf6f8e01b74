WITH lines AS (
    SELECT p.matkl, m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
)
SELECT
    matkl, sla_days,
    count(*) AS delivered_lines,
    count(*) FILTER (days <= sla_days) AS on_time_lines,
    on_time_lines / delivered_lines * 100 AS on_time_rate
FROM (SELECT *, unnest(range(1, 27)) AS sla_days FROM lines WHERE matkl IS NOT NULL AND gr_date IS NOT NULL)
GROUP BY matkl, sla_days
