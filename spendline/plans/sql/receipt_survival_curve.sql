WITH orders AS (
    SELECT k.*, m.ebeln IS NOT NULL AS has_gr, m.first_gr_date, m.first_gr_date - k.bedat AS days
    FROM ekko k
    LEFT JOIN (SELECT ebeln, min(budat) AS first_gr_date FROM mseg GROUP BY ebeln) m
        ON m.ebeln = k.ebeln
), durations AS (
    SELECT
        werks,
        coalesce(first_gr_date <= DATE '2025-12-31', false) AS received,
        CASE WHEN received THEN greatest(days, 0) ELSE DATE '2025-12-31' - bedat END AS lead_days
    FROM orders
    WHERE werks IS NOT NULL AND bedat <= DATE '2025-12-31'
), steps AS (
    SELECT
        werks, lead_days,
        (SELECT count(*) FROM durations d WHERE d.werks = s.werks AND d.lead_days >= s.lead_days) AS n_waiting,
        count(*) AS n_received
    FROM durations s
    WHERE received
    GROUP BY werks, lead_days
)
SELECT *, product(1 - n_received / n_waiting) OVER (PARTITION BY werks ORDER BY lead_days) AS still_open
FROM steps
