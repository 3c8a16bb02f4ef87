-- The contracts that get a default risk score, with their traits and outcome.
SELECT applyid,
       greatest(DATE '2019-11-30' - min(due_day) FILTER (is_open), 0) AS days_overdue,
       count(DISTINCT seqno) FILTER (due_day < DATE '2019-11-30' AND paid_on > due_day) AS n_late,
       DATE '2019-11-30' - min(due_day) AS days_old,
       bool_or(paid_on > due_day + 31 AND due_day + 31 - DATE '2019-11-30' BETWEEN 1 AND 90)
           AS went_bad
FROM (
    SELECT *, coalesce(paid_day, DATE 'infinity') AS paid_on, paid_on > DATE '2019-11-30' AS is_open
    FROM (${instalments})
)
GROUP BY applyid
HAVING days_old >= 0 AND bool_or(is_open) AND days_overdue <= 30
