WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
)
SELECT
    lifnr, count(*) AS n_orders, quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days,
    max(days) AS max_days, stddev_samp(days) AS stddev_days
FROM orders
WHERE lifnr IS NOT NULL AND days IS NOT NULL
GROUP BY lifnr
