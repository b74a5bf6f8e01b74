SELECT
    k.* RENAME (werks AS werks_hdr, netwr AS netwr_hdr),
    p.* EXCLUDE (ebeln) RENAME (werks AS werks_itm, netwr AS netwr_itm)
FROM ekko k
JOIN ekpo p ON p.ebeln = k.ebeln
