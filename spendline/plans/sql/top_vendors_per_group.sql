WITH totals AS (
    SELECT matkl, year(bedat) AS order_year, lifnr, coalesce(sum(ekpo.netwr), 0) AS spend
    FROM ekpo JOIN ekko USING (ebeln)
    WHERE matkl IS NOT NULL AND lifnr IS NOT NULL AND bedat IS NOT NULL
    GROUP BY ALL
)
SELECT
    matkl, order_year, row_number() OVER (PARTITION BY matkl, order_year ORDER BY spend DESC, lifnr) AS position,
    lifnr, coalesce(name, lifnr) AS vendor_name, spend
FROM totals LEFT JOIN lfa1 USING (lifnr)
QUALIFY position <= 5
