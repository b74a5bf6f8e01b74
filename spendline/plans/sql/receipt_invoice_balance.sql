WITH moves AS (
    SELECT ebeln, ebelp, budat, coalesce(CASE bwart WHEN '101' THEN menge ELSE -menge END, 0) AS quantity
    FROM (SELECT DISTINCT * FROM mseg)
    WHERE bwart IN ('101', '102')
), received AS (
    SELECT ebeln, sum(netpr::DECIMAL(38, 2) * quantity) AS amount
    FROM moves JOIN ekpo USING (ebeln, ebelp)
    GROUP BY ebeln
), invoiced AS (
    SELECT ebeln, sum(netwr) AS amount FROM (SELECT DISTINCT * FROM rbkp) GROUP BY ebeln
)
SELECT
    ebeln,
    coalesce(received.amount, 0) AS received_value,
    coalesce(invoiced.amount, 0) AS invoiced_amount,
    received_value - invoiced_amount AS balance,
    CASE WHEN balance > 0 THEN 'received_not_invoiced' ELSE 'invoiced_not_received' END AS side
FROM ekko LEFT JOIN received USING (ebeln) LEFT JOIN invoiced USING (ebeln)
WHERE balance <> 0
