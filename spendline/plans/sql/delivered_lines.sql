SELECT
    k.ebeln, k.lifnr, k.ekorg, k.werks AS werks_hdr, k.bsart, k.bedat, k.netwr AS netwr_hdr, k.waers,
    p.ebelp, p.matnr, p.matkl, p.menge, p.meins, p.netpr, p.netwr AS netwr_itm, p.werks AS werks_itm,
    m.budat AS gr_date, m.bwart AS move_type,
    r.bldat AS inv_date, r.netwr AS inv_amount, r.bstat AS inv_status,
    m.budat - k.bedat AS lead_time_days,
    m.budat IS NOT NULL AS is_gr_posted,
    r.bldat IS NOT NULL AS is_invoiced,
    coalesce(lead_time_days <= 7, false) AS is_sla_met,
    CASE
        WHEN lead_time_days IS NULL THEN 'open'
        WHEN lead_time_days <= 7 THEN 'on_time'
        WHEN lead_time_days <= 14 THEN 'at_risk'
        ELSE 'breach'
    END AS sla_zone
FROM ekko k
JOIN ekpo p ON p.ebeln = k.ebeln
LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
LEFT JOIN rbkp r ON r.ebeln = k.ebeln
WHERE m.budat IS NOT NULL
