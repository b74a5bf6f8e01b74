SELECT ebeln, count(*) AS n_items, printf('%05d', 10 * count(*)) AS last_ebelp FROM ekpo GROUP BY ebeln
