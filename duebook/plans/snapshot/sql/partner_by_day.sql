-- All partner contracts in the snapshot's columns on each of `run_days`.
SELECT run_day, applyid, applycd, remainseed, remaininterest, remainremain, remaincount,
       realreceiverefundamount, remainamount,
       0::DECIMAL(28, 2) AS legalfee, 0::DECIMAL(28, 2) AS collectfee,
       NULL::TIMESTAMP AS recentdeducttime, coalesce(overduefine, 0) AS overduefine,
       coalesce(receiverefundamount, 0) AS receiverefundamount, dueseqno, 0 AS chuckflg,
       dueinterest, dueremain, dueseed, dueterms, maxduedate, duedate, overduedays, leasehold
FROM (${partner_arrears}) JOIN (${partner_measures}) USING (applyid)
