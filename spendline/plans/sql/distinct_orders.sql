SELECT DISTINCT ebeln FROM mseg WHERE ebeln IS NOT NULL
