SELECT * FROM ekko ORDER BY bedat NULLS LAST, ebeln
