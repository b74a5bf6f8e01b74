WITH materials AS (
    SELECT matnr, sum(netwr) AS spend FROM ekpo WHERE matnr IS NOT NULL GROUP BY matnr HAVING spend > 0
), ranked AS (
    SELECT *, row_number() OVER by_spend AS position, sum(spend) OVER by_spend AS so_far, sum(spend) OVER () AS overall
    FROM materials
    WINDOW by_spend AS (ORDER BY spend DESC, matnr)
)
SELECT
    matnr, spend, position, so_far / overall * 100 AS cumulative_pct,
    CASE
        WHEN (so_far - spend) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - spend) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
