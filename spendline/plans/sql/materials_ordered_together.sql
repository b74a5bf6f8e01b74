WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY matnr) AS orders
    FROM (SELECT DISTINCT ebeln, matnr FROM ekpo WHERE matnr IS NOT NULL)
)
SELECT
    a.matnr AS matnr_a, b.matnr AS matnr_b, count(*) AS n_orders, a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT ebeln) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.ebeln = b.ebeln AND a.matnr < b.matnr
GROUP BY a.matnr, b.matnr, a.orders, b.orders
HAVING count(*) >= 3
