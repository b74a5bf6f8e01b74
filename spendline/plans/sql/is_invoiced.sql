SELECT ebeln, bldat AS inv_date, bldat IS NOT NULL AS is_invoiced FROM ekko LEFT JOIN rbkp USING (ebeln)
