WITH entries AS (
    SELECT applyid, repaydate::DATE AS entry_day, 'debit' AS side, chargeid, amount
    FROM repay_schedule
    UNION ALL
    SELECT applyid, realpaiddate::DATE, 'credit', chargeid, -amount FROM repay_schedule
)
SELECT applyid, entry_day, side, chargeid, sum(amount)::DECIMAL(28, 2) AS entry_amount,
       (sum(entry_amount) OVER (PARTITION BY applyid ORDER BY entry_day, side DESC, chargeid))
           ::DECIMAL(28, 2) AS balance
FROM entries
WHERE applyid IS NOT NULL AND amount IS NOT NULL AND entry_day <= DATE '2020-03-15'
GROUP BY applyid, entry_day, side, chargeid
