WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
)
SELECT
    ebeln,
    days AS lead_days,
    CASE
        WHEN days IS NULL THEN 'open'
        WHEN days <= 7 THEN 'on_time'
        WHEN days <= 14 THEN 'at_risk'
        ELSE 'breach'
    END AS sla_zone
FROM orders
