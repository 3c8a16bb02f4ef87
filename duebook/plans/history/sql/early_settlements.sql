WITH capital AS (SELECT * FROM (${instalments}) WHERE is_capital),
settled AS (
    SELECT applyid, max(paid_day) AS settled_day, max(due_day) AS maturity_day
    FROM capital
    GROUP BY applyid
    HAVING count(paid_day) = count(*)
)
SELECT applyid, settled_day, maturity_day,
       date_diff('month', settled_day, maturity_day)::INT AS months_early,
       count(DISTINCT seqno) AS n_terms,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS prepaid_principal
FROM settled JOIN capital USING (applyid)
WHERE due_day > last_day(settled_day)
GROUP BY applyid, settled_day, maturity_day
