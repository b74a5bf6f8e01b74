WITH monthly AS (
    SELECT lifnr, date_trunc('month', bedat)::DATE AS month, coalesce(sum(netwr), 0) AS po_value, count(*) AS po_count
    FROM ekko
    WHERE lifnr IS NOT NULL AND bedat IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    avg(m.po_value) OVER (PARTITION BY m.lifnr ORDER BY m.month ROWS 2 PRECEDING) AS rolling_avg,
    earlier.po_value AS prior_year_value,
    rank() OVER (PARTITION BY m.month ORDER BY m.po_value DESC) AS spend_rank
FROM monthly m
LEFT JOIN monthly earlier ON earlier.lifnr = m.lifnr AND earlier.month = m.month - INTERVAL 12 MONTH
