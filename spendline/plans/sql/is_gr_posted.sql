SELECT ebeln, ebelp, budat AS gr_date, budat IS NOT NULL AS is_gr_posted
FROM ekpo LEFT JOIN mseg USING (ebeln, ebelp)
