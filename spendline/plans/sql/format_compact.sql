SELECT
    ebeln,
    netwr,
    CASE
        WHEN abs(netwr) >= 10000000 THEN printf('₹%.0fCr', netwr::DOUBLE / 1e7)
        WHEN abs(netwr) >= 1000000 THEN printf('₹%.0fM', netwr::DOUBLE / 1e6)
        ELSE printf('₹%.0fK', netwr::DOUBLE / 1e3)
    END AS label
FROM ekko
