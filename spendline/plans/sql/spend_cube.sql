WITH items AS (
    SELECT
        coalesce(ekorg, '(none)') AS org, coalesce(ekko.werks, '(none)') AS plant,
        coalesce(matkl, '(none)') AS grp, coalesce(year(bedat)::VARCHAR, '(none)') AS yr,
        ebeln, lifnr, ekpo.netwr
    FROM ekpo JOIN ekko USING (ebeln)
)
SELECT
    grouping(org, plant, grp, yr) AS level,
    coalesce(org, '(all)') AS ekorg, coalesce(plant, '(all)') AS werks,
    coalesce(grp, '(all)') AS matkl, coalesce(yr, '(all)') AS order_year,
    coalesce(sum(netwr), 0) AS spend, count(*) AS n_items,
    count(DISTINCT ebeln) AS n_orders, count(DISTINCT lifnr) AS n_vendors
FROM items
GROUP BY CUBE (org, plant, grp, yr)
HAVING count(*) > 0
