WITH RECURSIVE paths(lifnr, path) AS (
    SELECT lifnr, [lifnr]
    FROM lfa1
    WHERE parent_lifnr IS NULL OR parent_lifnr = lifnr OR parent_lifnr NOT IN (SELECT lifnr FROM lfa1)
    UNION ALL
    SELECT child.lifnr, list_append(path, child.lifnr)
    FROM paths JOIN lfa1 child ON child.parent_lifnr = paths.lifnr AND child.lifnr <> paths.lifnr
), own AS (
    SELECT lifnr, coalesce(sum(netwr), 0) AS own_spend FROM lfa1 LEFT JOIN ekko USING (lifnr) GROUP BY lifnr
), totals AS (
    SELECT above AS lifnr, sum(own_spend) AS total_spend
    FROM (SELECT unnest(path) AS above, own_spend FROM paths JOIN own USING (lifnr))
    GROUP BY above
)
SELECT lifnr, path[1] AS root_lifnr, len(path) - 1 AS depth, own_spend, total_spend
FROM own LEFT JOIN paths USING (lifnr) LEFT JOIN totals USING (lifnr)
