SELECT lifnr, spend, coalesce(name, lifnr) AS vendor_name
FROM (SELECT lifnr, coalesce(sum(netwr), 0) AS spend FROM ekko WHERE lifnr IS NOT NULL GROUP BY lifnr)
LEFT JOIN lfa1 USING (lifnr)
