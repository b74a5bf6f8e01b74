SELECT DISTINCT
    mblnr, zeile, ebeln, ebelp, matnr, menge, bwart, budat, werks, entered_at,
    CASE
        WHEN ebeln IS NULL OR ebelp IS NULL THEN 'no_order_item'
        WHEN budat IS NULL THEN 'undated'
        ELSE 'accepted'
    END AS verdict
FROM mseg
