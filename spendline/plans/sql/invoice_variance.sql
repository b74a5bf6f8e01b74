SELECT
    ebeln, lifnr, item_value, invoiced_amount,
    invoiced_amount - item_value AS variance,
    (invoiced_amount - item_value) / item_value * 100 AS variance_pct,
    CASE WHEN invoiced_amount < item_value THEN 'under' ELSE 'over' END AS side
FROM ekko
JOIN (SELECT ebeln, sum(netwr) AS item_value FROM ekpo GROUP BY ebeln) USING (ebeln)
JOIN (SELECT ebeln, sum(netwr) AS invoiced_amount FROM (SELECT DISTINCT * FROM rbkp) GROUP BY ebeln) USING (ebeln)
WHERE item_value > 0 AND invoiced_amount * 100 NOT BETWEEN item_value * 97 AND item_value * 102
