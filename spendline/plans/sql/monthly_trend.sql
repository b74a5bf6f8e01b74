WITH monthly AS (
    SELECT date_trunc('month', bedat)::DATE AS month, coalesce(sum(netwr), 0) AS po_value, count(*) AS po_count
    FROM ekko
    WHERE bedat IS NOT NULL
    GROUP BY ALL
)
SELECT
    month, strftime(month, '%Y-%m') AS month_label, po_value, po_count,
    avg(po_value) OVER (ORDER BY month ROWS 2 PRECEDING) AS rolling_avg
FROM monthly
ORDER BY month
