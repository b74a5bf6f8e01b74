WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
)
SELECT
    year(bedat) AS order_year, werks, count(*) AS n_pos,
    coalesce(sum(netwr), 0) AS po_value,
    coalesce(sum(invoiced), 0) AS invoiced_amount,
    po_value - invoiced_amount AS open_exposure,
    count(*) FILTER (has_gr) / count(*) * 100 AS gr_rate,
    avg(days) AS avg_lead_time
FROM orders LEFT JOIN (SELECT ebeln, sum(netwr) AS invoiced FROM rbkp GROUP BY ebeln) USING (ebeln)
WHERE bedat IS NOT NULL AND werks IS NOT NULL
GROUP BY 1, 2
