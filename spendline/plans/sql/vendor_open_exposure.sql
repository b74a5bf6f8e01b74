WITH amounts AS (
    SELECT lifnr, netwr AS ordered, NULL AS invoiced FROM ekko
    UNION ALL SELECT lifnr, NULL, rbkp.netwr FROM rbkp LEFT JOIN ekko USING (ebeln)
), vendors AS (
    SELECT
        coalesce(lifnr, '(none)') AS lifnr,
        coalesce(sum(ordered), 0) AS po_value,
        coalesce(sum(invoiced), 0) AS invoiced_amount,
        po_value - invoiced_amount AS open_exposure
    FROM amounts
    GROUP BY 1
)
SELECT
    *,
    CASE
        WHEN abs(open_exposure) >= 10000000 THEN printf('₹%.0fCr', open_exposure::DOUBLE / 1e7)
        WHEN abs(open_exposure) >= 1000000 THEN printf('₹%.0fM', open_exposure::DOUBLE / 1e6)
        ELSE printf('₹%.0fK', open_exposure::DOUBLE / 1e3)
    END AS exposure_label
FROM vendors
