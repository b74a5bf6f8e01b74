WITH invoices AS (
    SELECT
        belnr, gjahr, coalesce(lifnr, '(none)') AS vendor, bldat, budat, coalesce(r.netwr, 0) AS value,
        coalesce(net_days, 0) AS term,
        last_day(unnest(generate_series(date_trunc('month', budat), DATE '2025-12-01', INTERVAL 1 MONTH))) AS month_end
    FROM (SELECT DISTINCT * FROM rbkp) r LEFT JOIN ekko USING (ebeln) LEFT JOIN payment_terms USING (lifnr)
), standing AS (
    SELECT
        vendor, month_end, month_end - bldat - term AS days_over,
        if(last_day(budat) = month_end, value, 0) AS invoiced,
        coalesce(sum(amount) FILTER (last_day(greatest(paid_on, budat)) = month_end), 0) AS paid,
        coalesce(sum(discount) FILTER (last_day(greatest(paid_on, budat)) = month_end), 0) AS deducted,
        value - coalesce(sum(amount), 0) - coalesce(sum(discount), 0) AS balance
    FROM invoices i
    LEFT JOIN (SELECT DISTINCT * FROM payments) p ON p.belnr = i.belnr AND p.gjahr = i.gjahr AND paid_on <= month_end
    GROUP BY i.belnr, i.gjahr, vendor, month_end, bldat, budat, term, value
)
SELECT
    vendor AS lifnr, month_end, sum(invoiced) AS invoiced, sum(paid) AS paid, sum(deducted) AS discount,
    sum(balance) AS closing_balance, count(*) FILTER (balance <> 0) AS n_open,
    coalesce(sum(balance) FILTER (balance > 0 AND days_over > 0), 0) AS overdue,
    coalesce(sum(balance) FILTER (balance > 0 AND days_over > 90), 0) AS overdue_90
FROM standing
GROUP BY vendor, month_end
