WITH marked AS (
    SELECT *, entered_at > lag(entered_at) OVER by_time + INTERVAL 30 MINUTE AS after_pause
    FROM ekko
    WHERE lifnr IS NOT NULL AND werks IS NOT NULL
    WINDOW by_time AS (PARTITION BY lifnr, werks ORDER BY entered_at, ebeln)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY lifnr, werks ORDER BY entered_at, ebeln) AS burst
    FROM marked
)
SELECT
    first(ebeln ORDER BY entered_at, ebeln) AS first_ebeln, lifnr, werks,
    min(entered_at) AS started_at, max(entered_at) AS ended_at,
    count(*) AS n_orders, coalesce(sum(netwr), 0) AS total_value, max(netwr) AS max_value
FROM numbered
GROUP BY lifnr, werks, burst
HAVING count(*) >= 2
