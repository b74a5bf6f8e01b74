SELECT ebeln, row_number() OVER (ORDER BY bedat NULLS LAST, ebeln) AS position, bedat, lifnr, netwr FROM ekko
