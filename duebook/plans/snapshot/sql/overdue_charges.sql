SELECT chargeid, applyid, seqno, paytype, amount, resultflg, repaydate::DATE AS due_day,
       (DATE '2020-03-15' - due_day)::INT AS days_late
FROM repay_schedule ANTI JOIN (${waived_terms}) USING (applyid, seqno)
WHERE applyid IS NOT NULL AND seqno > 0 AND realpaiddate IS NULL
  AND days_late >= 1 AND repaymonth <= '202003'
