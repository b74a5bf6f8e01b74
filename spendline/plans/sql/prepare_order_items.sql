SELECT
    line_id, draft_id,
    printf('%05d', 10 * row_number() OVER (PARTITION BY draft_id ORDER BY line_id)) AS ebelp,
    matnr, split_part(matnr, '-', 1) AS matkl, menge,
    CASE WHEN starts_with(matnr, 'RM') THEN 'KG' WHEN matnr IS NOT NULL THEN 'EA' END AS meins,
    netpr, TRY_CAST(netpr::DECIMAL(38, 2) * menge AS DECIMAL(18, 2)) AS netwr, werks
FROM (SELECT DISTINCT * FROM draft_lines)
JOIN order_drafts USING (draft_id)
