SELECT *, printf('%05d', 10 * row_number() OVER (PARTITION BY draft_id ORDER BY line_id)) AS ebelp
FROM (SELECT DISTINCT * FROM draft_lines)
