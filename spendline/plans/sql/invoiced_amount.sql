SELECT coalesce(sum(netwr), 0) AS invoiced_amount FROM rbkp
