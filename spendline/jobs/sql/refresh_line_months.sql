WITH lines_after AS (
    SELECT k.bedat, m.budat, greatest(k.entered_at, m.entered_at, r.entered_at) AS entered_at
    FROM ekko k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN mseg m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN rbkp r ON r.ebeln = k.ebeln
), lines_before AS (
    SELECT k.bedat, m.budat, k.entered_at
    FROM (FROM ekko WHERE entered_at < '2025-07-01') k
    JOIN ekpo p ON p.ebeln = k.ebeln
    LEFT JOIN (FROM mseg WHERE entered_at < '2025-07-01') m ON m.ebeln = p.ebeln AND m.ebelp = p.ebelp
    LEFT JOIN (FROM rbkp WHERE entered_at < '2025-07-01') r ON r.ebeln = k.ebeln
)
SELECT
    coalesce(strftime(bedat, '%Y-%m'), 'undated') AS month_label,
    count(*) FILTER (NOT is_after) AS lines_before,
    count(*) FILTER (is_after) AS lines_after,
    count(budat) FILTER (NOT is_after) AS delivered_before,
    count(budat) FILTER (is_after) AS delivered_after,
    max(entered_at) >= '2025-07-01' AS refreshed
FROM (SELECT *, false AS is_after FROM lines_before UNION ALL SELECT *, true FROM lines_after)
GROUP BY 1
