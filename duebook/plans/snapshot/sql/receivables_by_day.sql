-- Monthly payments fallen due and penalties owed in `charges` on each of `run_days`.
SELECT run_day, applyid,
       sum(CASE WHEN kind IN ('principal', 'interest') THEN amount ELSE 0 END)::DECIMAL(28, 2)
           AS receiverefundamount,
       sum(CASE WHEN unpaid_kind = 'penalty' AND resultflg NOT IN (6, 8) THEN amount ELSE 0 END)
           ::DECIMAL(28, 2) AS overduefine
FROM (${classified_charges})
WHERE matured
GROUP BY run_day, applyid
