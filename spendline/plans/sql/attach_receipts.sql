SELECT p.*, m.budat AS gr_date, m.bwart AS move_type
FROM ekpo p
LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
