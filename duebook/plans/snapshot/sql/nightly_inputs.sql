-- The inputs of `inhouse_measures` and `partner_measures` for the pinned run day.
run_days AS (SELECT DATE '2020-03-15' AS run_day),
portfolio AS (${nightly_portfolio}),
charges AS (${normalize_schedule})
