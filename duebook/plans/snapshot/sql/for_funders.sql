SELECT * FROM (${read_contracts}) WHERE fininstid IN (4, 5, 6)
