SELECT * FROM (${read_contracts}) WHERE dt = DATE '2020-03-15' AND closedate IS NULL
