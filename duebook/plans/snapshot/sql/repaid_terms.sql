SELECT applyid, count(DISTINCT seqno) AS leasehold FROM (${repaid_capital_charges}) GROUP BY applyid
