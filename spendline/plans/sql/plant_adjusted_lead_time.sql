WITH RECURSIVE orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
), fitted(sweep, lifnr, werks, days, level) AS (
    SELECT 1, lifnr, werks, days, avg(days) OVER (PARTITION BY lifnr)
    FROM orders
    WHERE lifnr IS NOT NULL AND werks IS NOT NULL AND days IS NOT NULL
    UNION ALL
    SELECT sweep + 1, lifnr, werks, days, avg(days - effect) OVER (PARTITION BY lifnr)
    FROM (SELECT *, avg(days - level) OVER (PARTITION BY werks) AS effect FROM fitted WHERE sweep < 10)
)
SELECT lifnr, count(*) AS n_orders, avg(days) AS raw_days, any_value(level) AS adjusted_days
FROM fitted
WHERE sweep = 10
GROUP BY lifnr
