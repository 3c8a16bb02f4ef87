WITH ${nightly_inputs}
SELECT * EXCLUDE (run_day) FROM (${partner_by_day})
