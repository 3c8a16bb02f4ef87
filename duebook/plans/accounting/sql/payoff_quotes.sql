WITH charges AS (
    SELECT * FROM (${normalize_schedule})
    UNION ALL
    SELECT * EXCLUDE (unreadable) FROM (${normalize_text_ledger})
), periods AS (
    SELECT *, CASE WHEN paid_day IS NULL THEN amount END AS unpaid,
           paytype IN (13, 22) AS is_interest, due_day > DATE '2020-03-15' AS ahead,
           min(due_day) FILTER (is_interest AND ahead) OVER (PARTITION BY applyid) AS period_end,
           coalesce(
               max(due_day) FILTER (is_interest AND NOT ahead) OVER (PARTITION BY applyid),
               period_end - INTERVAL 1 MONTH
           )::DATE AS period_start
    FROM (SELECT DISTINCT applyid FROM (${open_contracts}) WHERE applyid IS NOT NULL)
    LEFT JOIN charges USING (applyid)
), sums AS (
    SELECT applyid,
           sum(unpaid) FILTER (paytype IN (12, 14)) AS principal,
           sum(unpaid) FILTER (is_interest AND ahead IS NOT TRUE) AS interest_due,
           sum(unpaid) FILTER (paytype = 16 AND coalesce(resultflg, 0) NOT IN (6, 8)) AS penalties,
           sum(unpaid) FILTER (paytype = 9 OR paytype BETWEEN 2 AND 7) AS fees,
           sum(unpaid) FILTER (coalesce(paytype, 0) NOT IN (2, 3, 4, 5, 6, 7, 9, 12, 13, 14, 16, 22))
               AS other_charges,
           (sum(unpaid) FILTER (is_interest AND due_day = period_end) * 100)::HUGEINT
               * greatest(DATE '2020-03-15' - period_start, 0) // (period_end - period_start)
               * 0.01 AS interest_accrued,
           list_sum([principal, interest_due, penalties, fees, other_charges, interest_accrued])
               AS payoff,
           sum(unpaid) FILTER (is_interest AND ahead) - coalesce(interest_accrued, 0)
               AS interest_saved
    FROM periods
    GROUP BY applyid, period_start, period_end
)
SELECT applyid, coalesce(COLUMNS(* EXCLUDE (applyid)), 0)::DECIMAL(28, 2) FROM sums
