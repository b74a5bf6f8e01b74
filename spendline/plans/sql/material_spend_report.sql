SELECT
    matnr,
    replace(replace(replace(replace(matnr, 'RM-', ''), 'MRO-', ''), 'PKG-', ''), 'ELE-', '') AS material_label,
    spend,
    printf('₹%.1fM', spend::DOUBLE / 1e6) AS spend_label,
    row_number() OVER (ORDER BY spend, matnr) AS position
FROM (SELECT matnr, coalesce(sum(netwr), 0) AS spend FROM ekpo WHERE matnr IS NOT NULL GROUP BY matnr)
ORDER BY position
