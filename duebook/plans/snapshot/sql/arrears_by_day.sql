-- The overdue measures of `charges` on each of `run_days`.
SELECT run_day, applyid,
       count(DISTINCT seqno) AS dueterms,
       sum(CASE kind WHEN 'principal' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS dueseed,
       sum(CASE kind WHEN 'interest' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS dueinterest,
       sum(CASE kind WHEN 'balloon' THEN amount ELSE 0 END)::DECIMAL(28, 2) AS dueremain,
       min(seqno) AS dueseqno,
       max(due_day) AS maxduedate,
       (min(resultflg) IS NOT DISTINCT FROM 3)::INT AS chuckflg,
       arg_min(term_due_day, seqno) AS duedate,
       (run_day - duedate)::INT AS overduedays
FROM (${classified_charges})
WHERE matured AND paid_day IS NULL AND seqno > 0 AND NOT waived
GROUP BY run_day, applyid
