SELECT ebeln, ebelp, budat AS gr_date, bwart AS move_type FROM mseg
