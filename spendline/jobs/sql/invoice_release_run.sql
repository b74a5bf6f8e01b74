WITH RECURSIVE invoices AS (
    SELECT DISTINCT * FROM rbkp
), received AS (
    SELECT ebeln, sum(m.menge::DECIMAL(20, 0) * netpr * CASE bwart WHEN '101' THEN 1 WHEN '102' THEN -1 END) AS value
    FROM (SELECT DISTINCT * FROM mseg) m JOIN ekpo USING (ebeln, ebelp)
    GROUP BY ebeln
), unblocked AS (
    SELECT ebeln, sum(netwr) AS amount FROM invoices WHERE bstat IS DISTINCT FROM 'A' GROUP BY ebeln
), blocked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ebeln ORDER BY coalesce(netwr >= 0, true), bldat NULLS LAST, gjahr, belnr
    ) AS turn
    FROM invoices WHERE bstat = 'A'
), turns(ebeln, turn, received_value, accepted_after, verdict) AS (
    SELECT ebeln, 0::BIGINT, coalesce(value, 0)::DECIMAL(28, 2), coalesce(amount, 0)::DECIMAL(28, 2), ''
    FROM ekko LEFT JOIN received USING (ebeln) LEFT JOIN unblocked USING (ebeln)
    UNION ALL
    SELECT ebeln, turn, received_value, accepted + CASE verdict WHEN 'released' THEN netwr ELSE 0 END, verdict
    FROM (
        SELECT b.ebeln, b.turn, received_value, accepted_after AS accepted, netwr, CASE
            WHEN netwr IS NULL THEN 'no_amount'
            WHEN netwr <= 0 OR accepted_after + netwr <= 1.02 * received_value THEN 'released'
            ELSE 'held'
        END AS verdict
        FROM turns t JOIN blocked b ON b.ebeln = t.ebeln AND b.turn = t.turn + 1
    )
)
SELECT belnr, gjahr, ebeln, netwr, received_value, accepted_after, coalesce(verdict, 'no_order') AS verdict
FROM blocked LEFT JOIN turns USING (ebeln, turn)
