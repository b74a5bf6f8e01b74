SELECT lifnr, spend, printf('₹%.2f Cr', spend::DOUBLE / 1e7) AS label
FROM (SELECT lifnr, coalesce(sum(netwr), 0) AS spend FROM ekko WHERE lifnr IS NOT NULL GROUP BY lifnr)
