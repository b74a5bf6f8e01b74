SELECT ebeln, min(budat) AS gr_date FROM mseg WHERE ebeln IS NOT NULL GROUP BY ebeln
