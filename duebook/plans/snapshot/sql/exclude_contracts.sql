SELECT * FROM (${read_contracts}) ANTI JOIN excluded_codes USING (applycd) WHERE applycd IS NOT NULL
