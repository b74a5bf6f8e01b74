WITH periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY ebeln, ebelp ORDER BY changed_at, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM ekpo_changes)
)
SELECT
    ebeln, ebelp, row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY changed_at, change_id) AS version,
    change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, matnr, menge, netpr, netwr
FROM periods
WHERE op <> 'D'
