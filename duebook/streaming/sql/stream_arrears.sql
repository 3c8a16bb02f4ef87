WITH run_days AS (SELECT DATE '2020-04-15' AS run_day),
portfolio AS (${nightly_portfolio}),
charges AS (
    SELECT *, repaydate::DATE AS due_day, realpaiddate::DATE AS paid_day
    FROM (${ledger_change_merge})
)
SELECT * EXCLUDE (run_day) FROM (${arrears_by_day})
