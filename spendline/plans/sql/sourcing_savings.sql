WITH items AS (
    SELECT
        matnr, year(bedat) AS order_year, lifnr, menge, ekpo.netwr, ln(ekpo.netwr / menge) AS log_price,
        abs(log_price - median(round(log_price, 2)) OVER (PARTITION BY matnr)) <= ln(5) AS sound
    FROM ekpo JOIN ekko USING (ebeln)
    WHERE menge > 0 AND ekpo.netwr > 0 AND matnr IS NOT NULL AND lifnr IS NOT NULL AND bedat IS NOT NULL
), offers AS (
    SELECT
        matnr, order_year, lifnr, count(*) FILTER (sound) AS n_items, sum(netwr) AS everything,
        sum(menge) FILTER (sound) AS quantity, coalesce(sum(netwr) FILTER (sound), 0) AS bought,
        (((bought * 200)::HUGEINT + quantity) // (2 * quantity))::DECIMAL(20, 0) * 0.01 AS price
    FROM items
    GROUP BY 1, 2, 3
)
SELECT
    matnr, order_year, count(*) AS n_vendors, sum(everything) AS spend, spend - sum(bought) AS suspect_spend,
    sum(bought) / sum(quantity) AS avg_price,
    first(lifnr ORDER BY price, lifnr) FILTER (n_items >= 3) AS best_lifnr,
    min(price) FILTER (n_items >= 3) AS best_price,
    greatest(sum(bought) - best_price * sum(quantity)::DECIMAL(15, 0), 0) AS savings
FROM offers
GROUP BY matnr, order_year
HAVING savings > 0 OR suspect_spend > 0
