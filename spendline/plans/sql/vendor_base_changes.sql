WITH active AS (
    SELECT DISTINCT lifnr, date_trunc('quarter', bedat)::DATE AS quarter_start
    FROM ekko
    WHERE lifnr IS NOT NULL AND bedat IS NOT NULL
), quarters AS (
    SELECT unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM active
), counted AS (
    SELECT
        quarter_start,
        count(lifnr) AS n_active,
        count(lifnr) FILTER (last_seen IS NULL) AS n_new,
        count(lifnr) FILTER (last_seen = quarter_start - INTERVAL 3 MONTH) AS n_retained
    FROM quarters
    LEFT JOIN (SELECT *, lag(quarter_start) OVER (PARTITION BY lifnr ORDER BY quarter_start) AS last_seen FROM active)
        USING (quarter_start)
    GROUP BY quarter_start
)
SELECT
    *,
    n_active - n_new - n_retained AS n_returned,
    lag(n_active, 1, 0) OVER (ORDER BY quarter_start) - n_retained AS n_lapsed
FROM counted
