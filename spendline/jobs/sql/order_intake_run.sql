WITH totals AS (
    SELECT draft_id, count(*) AS n_items, coalesce(sum(netpr::DECIMAL(38, 2) * menge), 0) AS netwr
    FROM (SELECT DISTINCT * FROM draft_lines)
    GROUP BY draft_id
)
SELECT
    draft_id, printf('45%08d', row_number() OVER (ORDER BY bedat NULLS LAST, draft_id)) AS ebeln,
    lifnr, ekorg, werks, bsart, bedat, waers, coalesce(n_items, 0) AS n_items, netwr
FROM order_drafts LEFT JOIN totals USING (draft_id)
