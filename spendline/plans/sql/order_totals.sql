SELECT ebeln, coalesce(sum(netwr), 0) AS netwr, count(*) AS n_items FROM ekpo GROUP BY ebeln
