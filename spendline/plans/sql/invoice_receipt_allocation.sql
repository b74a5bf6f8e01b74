WITH receipt_values AS (
    SELECT ebeln, mblnr, sum(netpr::DECIMAL(38, 2) * m.menge) AS value, min(budat) AS day
    FROM (SELECT DISTINCT * FROM mseg) m JOIN ekpo USING (ebeln, ebelp)
    WHERE bwart = '101'
    GROUP BY ebeln, mblnr
), receipts AS (
    SELECT *, sum(value) OVER (PARTITION BY ebeln ORDER BY day NULLS LAST, mblnr) AS reach
    FROM receipt_values
    WHERE value > 0
), invoices AS (
    SELECT *, sum(netwr) OVER (PARTITION BY ebeln ORDER BY bldat NULLS LAST, gjahr, belnr) AS reach
    FROM (SELECT DISTINCT * FROM rbkp)
    WHERE netwr > 0
)
SELECT ebeln, mblnr, belnr, gjahr, least(r.reach, i.reach) - greatest(r.reach - value, i.reach - netwr) AS amount
FROM receipts r JOIN invoices i USING (ebeln)
WHERE amount > 0
