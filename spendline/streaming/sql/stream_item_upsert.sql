WITH deciding AS (
    FROM ekpo_changes
    QUALIFY row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT d.ebeln, d.ebelp, d.change_id, d.op = 'D' AS is_deleted, kept.matnr, kept.menge, kept.netpr, kept.netwr
FROM deciding d LEFT JOIN (FROM deciding WHERE op <> 'D') kept USING (change_id)
