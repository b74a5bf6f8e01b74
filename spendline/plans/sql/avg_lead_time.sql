WITH lines AS (
    SELECT m.budat AS gr_date, m.budat - k.bedat AS days
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
)
SELECT avg(days) AS avg_lead_time FROM lines
