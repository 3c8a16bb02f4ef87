-- Each of `charges` on each of `run_days`, with its kind in `portfolio` and its state.
SELECT run_day, charges.*,
       CASE WHEN paytype = 12 THEN 'principal'
            WHEN list_contains(interest_types, paytype) THEN 'interest'
            WHEN paytype = 14 THEN 'balloon'
            WHEN paytype = 16 THEN 'penalty'
            WHEN paytype = 9 THEN 'legal'
            WHEN list_contains(collection_types, paytype) THEN 'collection' END AS kind,
       CASE WHEN paid_day IS NULL THEN kind END AS unpaid_kind,
       due_day < run_day AND repaymonth <= strftime(run_day, '%Y%m') AS matured,
       count(*) FILTER (paytype = 16 AND resultflg = 6) OVER term > 0 AS waived,
       min(due_day) OVER term AS term_due_day
FROM charges, run_days, portfolio
WHERE applyid IS NOT NULL
WINDOW term AS (PARTITION BY run_day, applyid, seqno)
