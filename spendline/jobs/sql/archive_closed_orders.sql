WITH entries AS (
    SELECT 'ekko' AS doc_table, ebeln, entered_at, netwr::DECIMAL(28, 2) AS control FROM ekko
    UNION ALL SELECT 'ekpo', ebeln, NULL, netwr FROM ekpo
    UNION ALL SELECT 'mseg', ebeln, entered_at, menge FROM mseg
    UNION ALL SELECT 'rbkp', ebeln, entered_at, netwr FROM rbkp
    UNION ALL SELECT 'payments', ebeln, entered_at, amount
        FROM payments LEFT JOIN (SELECT DISTINCT belnr, gjahr, ebeln FROM rbkp) USING (belnr, gjahr)
), paid AS (
    SELECT belnr, gjahr, sum(coalesce(amount, 0)) + sum(coalesce(discount, 0)) AS cleared
    FROM (SELECT DISTINCT * FROM payments)
    GROUP BY belnr, gjahr
), closed AS (
    SELECT ebeln, year(bedat)::VARCHAR AS order_year
    FROM ekko SEMI JOIN mseg USING (ebeln) SEMI JOIN rbkp USING (ebeln)
    ANTI JOIN (FROM entries WHERE entered_at >= '2025-01-01') USING (ebeln)
    ANTI JOIN (
        FROM rbkp LEFT JOIN paid USING (belnr, gjahr) WHERE netwr IS DISTINCT FROM coalesce(cleared, 0)
    ) USING (ebeln)
    WHERE bedat IS NOT NULL
)
SELECT
    doc_table, coalesce(order_year, 'live') AS location, count(*) AS row_count,
    count(DISTINCT ekko.ebeln) AS n_orders, coalesce(sum(control), 0) AS control_total
FROM entries LEFT JOIN closed USING (ebeln) LEFT JOIN ekko USING (ebeln)
GROUP BY 1, 2
