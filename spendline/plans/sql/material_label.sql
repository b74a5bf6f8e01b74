SELECT
    matnr,
    replace(replace(replace(replace(matnr, 'RM-', ''), 'MRO-', ''), 'PKG-', ''), 'ELE-', '') AS material_label
FROM mara
