WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
)
SELECT lifnr, coalesce(sum(netwr), 0) AS spend, count(*) FILTER (has_gr) / count(*) * 100 AS gr_rate
FROM orders
WHERE lifnr IS NOT NULL
GROUP BY lifnr
