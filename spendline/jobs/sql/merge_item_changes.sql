WITH deciding AS (
    FROM ekpo_changes
    QUALIFY row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT ebeln, ebelp, matnr, matkl, menge, meins, netpr, netwr, werks, change_id FROM deciding WHERE op <> 'D'
UNION ALL
SELECT ebeln, ebelp, matnr, matkl, menge, meins, netpr, netwr, werks, NULL
FROM ekpo ANTI JOIN deciding USING (ebeln, ebelp)
