WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
), runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY lifnr ORDER BY bedat, ebeln)
            - row_number() OVER (PARTITION BY lifnr, days > 7 ORDER BY bedat, ebeln) AS run
    FROM orders
    WHERE lifnr IS NOT NULL AND days IS NOT NULL
)
SELECT
    lifnr, first(ebeln ORDER BY bedat, ebeln) AS first_ebeln, last(ebeln ORDER BY bedat, ebeln) AS last_ebeln,
    min(bedat) AS first_date, max(bedat) AS last_date, count(*) AS n_orders, max(days) AS max_lead_days
FROM runs
WHERE days > 7
GROUP BY lifnr, run
HAVING count(*) >= 3
