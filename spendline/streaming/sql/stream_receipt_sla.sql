SELECT
    lifnr,
    count(*) FILTER (days <= 7) AS on_time_lines,
    count(*) FILTER (days BETWEEN 8 AND 14) AS at_risk_lines,
    count(*) FILTER (days > 14) AS breach_lines,
    avg(days) AS avg_lead_time
FROM (SELECT lifnr, budat - bedat AS days FROM (SELECT DISTINCT * FROM mseg) JOIN ekko USING (ebeln))
WHERE lifnr IS NOT NULL AND days IS NOT NULL
GROUP BY lifnr
