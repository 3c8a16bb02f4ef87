SELECT applyid, applycd, remainseed::DOUBLE AS remainseed, remaininterest::DOUBLE AS remaininterest,
       remainremain::DOUBLE AS remainremain, remaincount::INT AS remaincount,
       realreceiverefundamount::DOUBLE AS realreceiverefundamount,
       remainamount::DOUBLE AS remainamount, legalfee::DOUBLE AS legalfee,
       collectfee::DOUBLE AS collectfee, recentdeducttime, overduefine::DOUBLE AS overduefine,
       receiverefundamount::DOUBLE AS receiverefundamount, dueseqno, chuckflg::TINYINT AS chuckflg,
       dueinterest::DOUBLE AS dueinterest, dueremain::DOUBLE AS dueremain,
       dueseed::DOUBLE AS dueseed, dueterms::INT AS dueterms,
       strftime(maxduedate, '%Y-%m-%d') AS maxduedate, strftime(duedate, '%Y-%m-%d') AS duedate,
       overduedays, leasehold::INT AS leasehold
FROM (${delinquency_snapshot})
