WITH ${nightly_inputs}
SELECT * EXCLUDE (run_day)
FROM (${receivables_by_day}) SEMI JOIN (${open_contracts}) USING (applyid)
