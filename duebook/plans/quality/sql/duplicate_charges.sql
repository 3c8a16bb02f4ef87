SELECT applyid, seqno, paytype, amount, repaydate::DATE AS due_day, count(*) AS n_rows,
       count(DISTINCT chargeid) AS n_ids, min(chargeid) AS first_chargeid,
       count(realpaiddate) AS n_paid,
       CASE n_ids WHEN 1 THEN 'redelivered' ELSE 'double_posted' END AS kind,
       (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM repay_schedule
WHERE COLUMNS(['applyid', 'seqno', 'paytype', 'amount', 'repaydate']) IS NOT NULL
GROUP BY applyid, seqno, paytype, amount, due_day
HAVING n_rows > 1
