WITH lines AS (
    SELECT m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
)
SELECT 'material_spend_report' AS report, count(DISTINCT matnr) AS row_count, coalesce(sum(netwr), 0) AS control_total
    FROM ekpo WHERE matnr IS NOT NULL
UNION ALL SELECT 'monthly_trend', count(DISTINCT date_trunc('month', bedat)), coalesce(sum(netwr), 0)
    FROM ekko WHERE bedat IS NOT NULL
UNION ALL SELECT 'vendor_scorecard', count(DISTINCT lifnr), coalesce(sum(netwr), 0) FROM ekko WHERE lifnr IS NOT NULL
UNION ALL SELECT 'three_way_match', 3, count(*) FROM ekko
UNION ALL SELECT 'procurement_lines', count(*), count(gr_date) FROM lines
UNION ALL SELECT 'lead_time_distribution', 26, count(*) FROM lines WHERE days BETWEEN 1 AND 26
UNION ALL SELECT 'kpi_summary', 1, coalesce(sum(netwr), 0) - (SELECT coalesce(sum(netwr), 0) FROM rbkp) FROM ekko
