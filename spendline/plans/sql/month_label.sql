SELECT ebeln, bedat, strftime(bedat, '%Y-%m') AS month_label FROM ekko
