SELECT k.*, r.bldat AS inv_date, r.netwr AS inv_amount, r.bstat AS inv_status
FROM ekko k
LEFT JOIN rbkp r ON r.ebeln = k.ebeln
