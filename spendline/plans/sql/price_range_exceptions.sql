SELECT
    ebeln, ebelp, matnr, netpr,
    CASE WHEN netpr < price_lo THEN 'below' ELSE 'above' END AS side,
    CASE WHEN netpr < price_lo THEN price_lo ELSE price_hi END AS broken_bound,
    (netpr::DECIMAL(38, 2) - broken_bound) * menge AS excess_value
FROM ekpo JOIN mara USING (matnr)
WHERE (netpr < price_lo OR netpr > price_hi) AND (price_lo > price_hi) IS NOT TRUE
