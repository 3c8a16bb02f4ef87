-- The nightly snapshot of both books on each of `run_days`.
WITH portfolio AS (${nightly_portfolio}), charges AS (${normalize_schedule})
SELECT * FROM (${inhouse_by_day})
UNION ALL
SELECT * FROM (${partner_by_day}) ANTI JOIN excluded_codes USING (applycd) WHERE applycd IS NOT NULL
