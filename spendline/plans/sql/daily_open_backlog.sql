WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
), placed AS (
    SELECT werks, bedat, netwr, CASE WHEN days < 0 THEN bedat ELSE first_gr_date END AS closed_on
    FROM orders
    WHERE bedat <= DATE '2025-12-31'
), calendar AS (
    SELECT werks, unnest(generate_series(min(bedat), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM placed
    GROUP BY werks
)
SELECT
    werks, day,
    count(*) FILTER (bedat = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > day) AS open_orders,
    coalesce(sum(netwr) FILTER (closed_on IS NULL OR closed_on > day), 0) AS open_value
FROM calendar JOIN placed USING (werks)
WHERE bedat <= day
GROUP BY werks, day
