SELECT matnr, coalesce(sum(netwr), 0) AS spend FROM ekpo WHERE matnr IS NOT NULL GROUP BY matnr
ORDER BY spend, matnr
