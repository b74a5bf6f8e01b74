WITH paid AS (
    SELECT DISTINCT *, coalesce(amount, 0)::DECIMAL(28, 2) + coalesce(discount, 0) AS cleared FROM payments
), pool AS (
    SELECT
        belnr, gjahr, lifnr, upper(regexp_replace(xblnr, '[^A-Za-z0-9]', '', 'g')) AS reference,
        coalesce(r.netwr, 0) - coalesce(cleared, 0) AS balance
    FROM (SELECT DISTINCT * FROM rbkp) r
    JOIN ekko USING (ebeln)
    LEFT JOIN (SELECT belnr, gjahr, sum(cleared) AS cleared FROM paid GROUP BY 1, 2) USING (belnr, gjahr)
    WHERE balance <> 0
), unapplied AS (
    SELECT *, upper(regexp_replace(note, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM paid ANTI JOIN rbkp USING (belnr, gjahr)
), candidates AS (
    SELECT
        payment_id, pool.belnr, pool.gjahr,
        CASE
            WHEN length(reference) >= 6 AND contains(plain, reference) THEN 'reference'
            WHEN balance = cleared THEN 'amount'
        END AS found_by
    FROM unapplied JOIN pool USING (lifnr)
    QUALIFY found_by = max(found_by) OVER (PARTITION BY payment_id)
)
SELECT
    payment_id, coalesce(max(found_by), 'none') AS basis, count(found_by) AS n_candidates,
    if(n_candidates = 1, max(c.belnr), NULL) AS belnr, if(n_candidates = 1, max(c.gjahr), NULL) AS gjahr
FROM unapplied LEFT JOIN candidates c USING (payment_id)
GROUP BY payment_id
