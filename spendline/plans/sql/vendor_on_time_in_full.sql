WITH moves AS (
    SELECT ebeln, ebelp, budat, coalesce(CASE bwart WHEN '101' THEN menge ELSE -menge END, 0) AS quantity
    FROM (SELECT DISTINCT * FROM mseg)
    WHERE bwart IN ('101', '102')
), items AS (
    SELECT
        lifnr,
        sum(quantity) >= menge AS in_full,
        sum(quantity) FILTER (budat - bedat <= 7) >= menge AS full_in_time
    FROM ekpo JOIN ekko USING (ebeln) LEFT JOIN moves USING (ebeln, ebelp)
    WHERE menge > 0 AND lifnr IS NOT NULL AND bedat IS NOT NULL
    GROUP BY ebeln, ebelp, lifnr, menge
)
SELECT
    lifnr, count(*) AS n_items, count(*) FILTER (in_full) AS n_in_full,
    count(*) FILTER (in_full AND full_in_time) AS n_on_time_in_full,
    n_on_time_in_full / n_items * 100 AS otif_rate
FROM items
GROUP BY lifnr
