SELECT *
FROM (SELECT applyid, applycd FROM (${contract_scope}) WHERE verdict = 'in_scope')
LEFT JOIN (${normalize_schedule}) USING (applyid)
