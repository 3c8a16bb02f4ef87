SELECT DISTINCT applyid, seqno FROM repay_schedule WHERE paytype = 16 AND resultflg = 6
