SELECT matnr, spend, printf('₹%.1fM', spend::DOUBLE / 1e6) AS label
FROM (SELECT matnr, coalesce(sum(netwr), 0) AS spend FROM ekpo WHERE matnr IS NOT NULL GROUP BY matnr)
