WITH totals AS (
    SELECT matnr, lifnr, sum(ekpo.netwr) AS bought
    FROM ekpo JOIN ekko USING (ebeln)
    WHERE matnr IS NOT NULL AND lifnr IS NOT NULL AND ekpo.netwr > 0
    GROUP BY ALL
)
SELECT
    matnr, sum(bought) AS spend, count(*) AS n_vendors, first(lifnr ORDER BY bought DESC, lifnr) AS top_lifnr,
    max(share) * 100 AS top_share_pct, sum(share * share) AS concentration
FROM (SELECT *, bought / sum(bought) OVER (PARTITION BY matnr) AS share FROM totals)
GROUP BY matnr
