SELECT
    ebeln, lifnr, netwr,
    DATE '2025-12-31' - bedat AS age_days,
    CASE WHEN age_days <= 7 THEN 'on_time' WHEN age_days <= 14 THEN 'at_risk' ELSE 'breach' END AS sla_zone,
    CASE WHEN lifnr IS NOT NULL THEN row_number() OVER (PARTITION BY lifnr ORDER BY bedat, ebeln) END
        AS vendor_position
FROM ekko ANTI JOIN mseg USING (ebeln)
WHERE bedat <= DATE '2025-12-31'
