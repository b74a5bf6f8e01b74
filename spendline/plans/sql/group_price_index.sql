WITH yearly AS (
    SELECT matkl, matnr, year(bedat) AS order_year, sum(menge) AS quantity, sum(ekpo.netwr) AS bought
    FROM ekpo JOIN ekko USING (ebeln)
    WHERE menge > 0 AND ekpo.netwr > 0
    GROUP BY ALL
)
SELECT
    later.matkl, later.order_year, count(*) AS n_materials,
    sum(earlier.bought) AS prior_spend, sum(later.bought) AS spend,
    100 * sum(later.bought / later.quantity * earlier.quantity) / prior_spend AS price_index,
    100 * spend / sum(later.bought / later.quantity * earlier.quantity) AS volume_index
FROM yearly later
JOIN yearly earlier
    ON earlier.matkl = later.matkl AND earlier.matnr = later.matnr AND earlier.order_year = later.order_year - 1
GROUP BY later.matkl, later.order_year
