SELECT ebeln, bedat, date_trunc('month', bedat)::DATE AS month FROM ekko
