WITH run_days AS (SELECT DATE '2020-03-15' AS run_day),
portfolio AS (${nightly_portfolio}),
charges AS (
    SELECT * FROM (${normalize_schedule})
    UNION ALL
    SELECT * EXCLUDE (unreadable) FROM (${normalize_text_ledger})
)
SELECT * EXCLUDE (run_day) FROM (${inhouse_by_day})
