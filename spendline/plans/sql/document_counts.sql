SELECT (SELECT count(*) FROM ekko) AS n_pos, (SELECT count(*) FROM ekpo) AS n_items
