WITH paid AS (
    SELECT
        belnr, gjahr, sum(coalesce(amount, 0)) + sum(coalesce(discount, 0)) AS cleared,
        sum(coalesce(discount, 0)) AS taken, max(paid_on) AS paid_on
    FROM (SELECT DISTINCT * FROM payments WHERE paid_on IS NOT NULL)
    GROUP BY belnr, gjahr
), invoices AS (
    SELECT
        lifnr, r.netwr, taken, coalesce(net_days, 0) AS net_days, cleared >= r.netwr AS settled,
        paid_on - bldat AS days,
        round(r.netwr::DECIMAL(28, 2) * coalesce(discount_pct, 0) * 0.01, 2) AS offer
    FROM (SELECT DISTINCT * FROM rbkp) r
    JOIN ekko USING (ebeln) LEFT JOIN payment_terms USING (lifnr) LEFT JOIN paid USING (belnr, gjahr)
    WHERE r.netwr > 0 AND bldat IS NOT NULL AND lifnr IS NOT NULL
)
SELECT
    lifnr, count(*) AS n_invoices, count(*) FILTER (settled) AS n_settled,
    avg(days) FILTER (settled) AS avg_days,
    sum(days * netwr) FILTER (settled) / sum(netwr) FILTER (settled) AS weighted_days,
    count(*) FILTER (settled AND days > net_days) AS n_late,
    coalesce(sum(taken) FILTER (settled), 0) AS discount_taken,
    coalesce(sum(offer - taken) FILTER (settled AND offer > taken), 0) AS discount_missed
FROM invoices
GROUP BY lifnr
