SELECT applyid,
       CASE WHEN coalesce(seqno, 0) <= 0 THEN 'no_term'
            WHEN repaymonth IS NULL OR repaymonth > '202003' THEN 'billing_month'
            WHEN waived THEN 'waived' END AS reason,
       count(*) AS n_charges, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS hidden_amount,
       (DATE '2020-03-15' - min(due_day))::INT AS max_days_late
FROM (${normalize_schedule})
LEFT JOIN (SELECT *, true AS waived FROM (${waived_terms})) USING (applyid, seqno)
WHERE applyid IS NOT NULL AND paytype IN (12, 13, 14, 22) AND paid_day IS NULL
  AND due_day < DATE '2020-03-15' AND reason IS NOT NULL
GROUP BY applyid, reason
