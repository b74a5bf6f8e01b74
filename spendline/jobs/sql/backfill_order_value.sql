SELECT ebeln, ekko.netwr AS old_netwr, totals.netwr, coalesce(n_items, 0) AS n_items
FROM ekko
LEFT JOIN (SELECT ebeln, coalesce(sum(netwr), 0) AS netwr, count(*) AS n_items FROM ekpo GROUP BY ebeln) totals
    USING (ebeln)
WHERE ekko.netwr IS DISTINCT FROM totals.netwr
