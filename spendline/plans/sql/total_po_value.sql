SELECT coalesce(sum(netwr), 0) AS total_po_value FROM ekko
