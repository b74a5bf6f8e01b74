WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(bedat)), max(bedat), INTERVAL 1 MONTH)))
        AS month_end
    FROM ekko
), standing AS (
    SELECT
        month_end,
        netwr,
        EXISTS (FROM mseg m WHERE m.ebeln = k.ebeln AND budat <= month_end) AS has_gr,
        EXISTS (FROM rbkp r WHERE r.ebeln = k.ebeln AND bldat <= month_end) AS has_inv,
        (SELECT sum(r.netwr) FROM rbkp r WHERE r.ebeln = k.ebeln AND bldat <= month_end) AS invoiced
    FROM months JOIN ekko k ON bedat <= month_end
)
SELECT
    month_end,
    count(*) FILTER (has_gr AND has_inv) AS fully_processed,
    count(*) FILTER (has_gr AND NOT has_inv) AS gr_no_invoice,
    count(*) FILTER (NOT has_gr) AS open_po,
    coalesce(sum(netwr), 0) - coalesce(sum(invoiced), 0) AS open_exposure
FROM standing
GROUP BY month_end
