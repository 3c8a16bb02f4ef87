SELECT applyid, dueseqno, duedate, overduedays FROM (${arrears_summary})
