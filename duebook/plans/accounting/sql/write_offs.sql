WITH closed AS (
    SELECT applyid, min(fininstid) AS fininstid, max(closedate) AS close_day
    FROM contracts
    WHERE dt = DATE '2020-03-15'
    GROUP BY applyid
    HAVING count(closedate) = count(*)
), both_books AS (
    SELECT 'inhouse' AS branch, applyid, paytype, amount, repaydate, realpaiddate
    FROM repay_schedule
    UNION ALL
    SELECT 'partner', applyid, paytype, amount, repaydate, realpaiddate FROM partner_schedule
)
SELECT branch, applyid, fininstid, close_day,
       (close_day - least(min(repaydate::DATE), CASE WHEN count(repaydate) > 0 THEN close_day END)
       )::INTEGER AS overduedays,
       sum(if(paytype IN (12, 14), amount, 0))::DECIMAL(28, 2) AS principal,
       sum(if(paytype IN (13, 22), amount, 0))::DECIMAL(28, 2) AS interest,
       sum(if(realpaiddate::DATE <= DATE '2020-03-15', amount, 0))::DECIMAL(28, 2) AS recovered,
       sum(if(realpaiddate::DATE <= DATE '2020-03-15', 0, amount))::DECIMAL(28, 2) AS net_loss
FROM both_books JOIN closed USING (applyid)
WHERE paytype IN (12, 13, 14, 22) AND amount > 0
  AND (realpaiddate IS NULL OR realpaiddate::DATE > close_day)
GROUP BY branch, applyid, fininstid, close_day
