WITH first_terms AS (
    SELECT applyid, min(due_day) AS first_due,
           count(paid_day) < count(*) OR max(paid_day) > first_due + 31 AS defaulted
    FROM (${instalments})
    WHERE seqno = 1
    GROUP BY applyid
), funders AS (
    SELECT DISTINCT ON (applyid) applyid, fininstid FROM contracts ORDER BY dt, fininstid NULLS LAST
)
SELECT date_trunc('quarter', first_due)::DATE AS due_quarter, fininstid, count(*) AS n_contracts,
       count(*) FILTER (defaulted) AS n_defaulted, n_defaulted / n_contracts AS default_rate
FROM first_terms LEFT JOIN funders USING (applyid)
WHERE first_due + 31 <= DATE '2020-03-15'
GROUP BY due_quarter, fininstid
