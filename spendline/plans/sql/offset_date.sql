SELECT ebeln, bedat, bedat + 7 AS due_on FROM ekko
