SELECT date_trunc('month', bedat)::DATE AS month, coalesce(sum(netwr), 0) AS po_value, count(*) AS po_count
FROM ekko
WHERE bedat IS NOT NULL
GROUP BY ALL
