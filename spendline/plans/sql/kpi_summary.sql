WITH lines AS (
    SELECT m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
), kpis AS (
    SELECT
        (SELECT count(*) FROM ekko) AS n_pos,
        (SELECT count(*) FROM ekpo) AS n_items,
        count(gr_date) / nullif(count(*), 0) * 100 AS gr_completion_rate,
        avg(days) AS avg_lead_time,
        count(*) FILTER (days <= 7) / nullif(count(gr_date), 0) * 100 AS on_time_rate,
        (SELECT coalesce(sum(netwr), 0) FROM ekko) AS total_po_value,
        (SELECT coalesce(sum(netwr), 0) FROM rbkp) AS invoiced_amount
    FROM lines
)
SELECT *, total_po_value - invoiced_amount AS open_exposure FROM kpis
