SELECT ebeln, ebelp, netpr, menge, TRY_CAST(netpr::DECIMAL(38, 2) * menge AS DECIMAL(18, 2)) AS item_value
FROM ekpo
