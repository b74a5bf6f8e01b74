SELECT
    date_trunc('month', budat)::DATE AS month,
    count(*) AS n_invoices,
    count(*) FILTER (days_late > 0) AS n_late,
    coalesce(sum(netwr) FILTER (days_late <= 0), 0) AS amount_at_close,
    coalesce(sum(netwr) FILTER (days_late > 0), 0) AS late_amount,
    max(days_late) FILTER (days_late > 0) AS max_days_late
FROM (SELECT DISTINCT *, entered_at::DATE - last_day(budat) AS days_late FROM rbkp WHERE budat IS NOT NULL)
GROUP BY 1
