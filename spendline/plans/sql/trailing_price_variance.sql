SELECT
    ebeln, ebelp, matnr, netpr,
    count(*) OVER history AS n_prior, avg(netpr) OVER history AS avg_price,
    min(netpr) OVER history AS best_price, netpr / avg(netpr) OVER history AS price_ratio
FROM ekpo JOIN ekko USING (ebeln)
WHERE matnr IS NOT NULL AND netpr > 0 AND bedat IS NOT NULL
WINDOW history AS (
    PARTITION BY matnr ORDER BY bedat RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
