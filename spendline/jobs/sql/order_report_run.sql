SELECT 'material_spend_report' AS report, count(DISTINCT matnr) AS row_count, coalesce(sum(netwr), 0) AS control_total
    FROM ekpo WHERE matnr IS NOT NULL
UNION ALL SELECT 'monthly_trend', count(DISTINCT date_trunc('month', bedat)), coalesce(sum(netwr), 0)
    FROM ekko WHERE bedat IS NOT NULL
UNION ALL SELECT 'vendor_scorecard', count(DISTINCT lifnr), coalesce(sum(netwr), 0) FROM ekko WHERE lifnr IS NOT NULL
UNION ALL SELECT 'three_way_match', 3, count(*) FROM ekko
