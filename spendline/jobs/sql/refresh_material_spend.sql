WITH deciding AS (
    FROM ekpo_changes
    QUALIFY row_number() OVER (PARTITION BY ebeln, ebelp ORDER BY changed_at DESC, change_id DESC) = 1
), items AS (
    SELECT false AS is_after, matnr, netwr FROM ekpo
    UNION ALL SELECT true, matnr, netwr FROM ekpo ANTI JOIN deciding USING (ebeln, ebelp)
    UNION ALL SELECT true, matnr, netwr FROM deciding WHERE op <> 'D'
)
SELECT
    matnr,
    count(*) FILTER (NOT is_after) AS items_before,
    count(*) FILTER (is_after) AS items_after,
    coalesce(sum(netwr) FILTER (NOT is_after), 0) AS spend_before,
    coalesce(sum(netwr) FILTER (is_after), 0) AS spend_after
FROM items
WHERE matnr IS NOT NULL
GROUP BY matnr
