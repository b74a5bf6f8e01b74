SELECT
    ebeln, ebelp, matnr,
    CASE WHEN starts_with(matnr, 'RM') THEN 'KG' WHEN matnr IS NOT NULL THEN 'EA' END AS meins
FROM ekpo
