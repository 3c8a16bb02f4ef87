SELECT applyid, seqno, paytype, amount, resultflg, repaydate::DATE AS due_day,
       realpaiddate::DATE AS paid_day, realpaiddate AS paid_time, repaymonth
FROM repay_schedule
