SELECT * FROM (${matured_charges}) SEMI JOIN (${open_contracts}) USING (applyid)
