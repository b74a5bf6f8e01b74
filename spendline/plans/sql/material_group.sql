SELECT ebeln, ebelp, matnr, split_part(matnr, '-', 1) AS matkl FROM ekpo
