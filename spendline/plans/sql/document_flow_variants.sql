WITH entries AS (
    SELECT ebeln, entered_at, 'O' AS letter FROM ekko
    UNION SELECT ebeln, entered_at, CASE WHEN bwart = '102' THEN 'X' ELSE 'R' END FROM mseg
    UNION SELECT ebeln, entered_at, 'I' FROM rbkp
), timeline AS (
    SELECT *, row_number() OVER by_time AS place, lag(letter) OVER by_time AS letter_before
    FROM entries SEMI JOIN ekko USING (ebeln)
    WINDOW by_time AS (PARTITION BY ebeln ORDER BY entered_at, instr('ORXI', letter))
), flows AS (
    SELECT
        string_agg(letter, '>' ORDER BY place) FILTER (letter IS DISTINCT FROM letter_before) AS variant,
        (epoch_us(max(entered_at)) - epoch_us(min(entered_at))) / 3600e6 AS hours
    FROM timeline
    GROUP BY ebeln
)
SELECT variant, count(*) AS n_orders, count(*) / (SELECT count(*) FROM ekko) * 100 AS share_pct, avg(hours) AS avg_hours
FROM flows
GROUP BY variant
