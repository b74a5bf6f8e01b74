SELECT
    werks, date_trunc('month', bedat)::DATE AS month, coalesce(sum(netwr), 0) AS po_value, count(*) AS po_count,
    count(*) FILTER (entered_at::DATE > last_day(bedat)) AS late_count
FROM ekko
WHERE werks IS NOT NULL AND bedat IS NOT NULL
GROUP BY 1, 2
