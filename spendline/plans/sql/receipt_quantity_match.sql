WITH moves AS (
    SELECT ebeln, ebelp, budat, coalesce(CASE bwart WHEN '101' THEN menge ELSE -menge END, 0) AS quantity
    FROM (SELECT DISTINCT * FROM mseg)
    WHERE bwart IN ('101', '102')
), running AS (
    SELECT *, sum(quantity) OVER (PARTITION BY ebeln, ebelp ORDER BY budat NULLS LAST) AS so_far FROM moves
)
SELECT
    ebeln, ebelp, menge AS ordered_qty,
    coalesce(sum(quantity), 0)::BIGINT AS received_qty,
    CASE
        WHEN menge IS NULL OR menge <= 0 THEN 'no_quantity'
        WHEN received_qty <= 0 THEN 'open'
        WHEN received_qty < menge THEN 'short'
        WHEN received_qty = menge THEN 'complete'
        ELSE 'over'
    END AS status,
    min(budat) FILTER (menge > 0 AND so_far >= menge) AS completed_on
FROM ekpo LEFT JOIN running USING (ebeln, ebelp)
GROUP BY ebeln, ebelp, menge
