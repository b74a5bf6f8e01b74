SELECT *, printf('45%08d', row_number() OVER (ORDER BY bedat NULLS LAST, draft_id)) AS ebeln
FROM order_drafts
