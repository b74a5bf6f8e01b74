SELECT *, total_po_value - invoiced_amount AS open_exposure
FROM (
    SELECT
        (SELECT coalesce(sum(netwr), 0) FROM ekko) AS total_po_value,
        (SELECT coalesce(sum(netwr), 0) FROM rbkp) AS invoiced_amount
)
