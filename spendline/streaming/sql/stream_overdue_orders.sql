SELECT ebeln, lifnr, netwr, deadline
FROM (SELECT *, entered_at + INTERVAL 168 HOUR AS deadline FROM ekko) k
WHERE deadline < '2026-01-01' AND NOT EXISTS (FROM mseg m WHERE m.ebeln = k.ebeln AND m.entered_at <= deadline)
