SELECT applyid, applycd, remainseed, remaininterest, remainremain, remaincount,
       realreceiverefundamount, remainamount, legalfee, collectfee, recentdeducttime
FROM (${attach_measures})
