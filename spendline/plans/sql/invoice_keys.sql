SELECT ebeln, bldat AS inv_date, netwr AS inv_amount, bstat AS inv_status FROM rbkp
