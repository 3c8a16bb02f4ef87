SELECT fininstid, listed.applyid, listed.applycd, remark,
       coalesce(sum(amount) FILTER (paytype IN (12, 14)), 0)::DECIMAL(28, 2) AS unpaid_principal,
       coalesce(sum(amount) FILTER (paytype IN (13, 22)), 0)::DECIMAL(28, 2) AS unpaid_interest
FROM (
    SELECT DISTINCT fininstid, applyid, applycd, remark
    FROM contracts
    WHERE dt = DATE '2020-03-15' AND closedate IS NULL
      AND fininstid IS NOT NULL AND applyid IS NOT NULL
) AS listed
LEFT JOIN repay_schedule AS s ON s.applyid = listed.applyid AND realpaiddate IS NULL
GROUP BY ALL
