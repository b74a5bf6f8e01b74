WITH paid AS (
    SELECT belnr, gjahr, sum(coalesce(amount, 0)) + sum(coalesce(discount, 0)) AS cleared
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY belnr, gjahr
), invoices AS (
    SELECT
        belnr, gjahr, lifnr, DATE '2025-12-31' - bldat AS age,
        coalesce(r.netwr, 0) - coalesce(cleared, 0) AS balance,
        if(
            r.netwr > 0 AND discount_pct > 0 AND balance = r.netwr AND age <= discount_days,
            round(r.netwr::DECIMAL(28, 2) * discount_pct * 0.01, 2), 0
        ) AS discount,
        CASE
            WHEN bstat = 'A' THEN 'blocked'
            WHEN bldat IS NULL OR trim(coalesce(bank_acct, ''), ' ') = '' THEN 'incomplete'
            WHEN balance > 0 AND discount = 0 AND age < coalesce(net_days, 0) THEN 'not_due'
        END AS obstacle
    FROM (SELECT DISTINCT * FROM rbkp) r
    LEFT JOIN ekko USING (ebeln) LEFT JOIN lfa1 USING (lifnr) LEFT JOIN payment_terms USING (lifnr)
    LEFT JOIN paid USING (belnr, gjahr)
    WHERE balance <> 0
)
SELECT
    belnr, gjahr, lifnr, balance, discount, coalesce(obstacle, if(owed > 0, 'pay', 'netted_out')) AS verdict,
    if(verdict = 'pay', owed, NULL) AS transfer_amount
FROM (SELECT *, sum(balance - discount) FILTER (obstacle IS NULL) OVER (PARTITION BY lifnr) AS owed FROM invoices)
