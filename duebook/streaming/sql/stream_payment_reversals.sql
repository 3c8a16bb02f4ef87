SELECT changeid, chargeid, applyid, amount, changedat AS reversed_at,
       lag(CASE WHEN changetype <> 'D' THEN realpaiddate END, 1, exported)
           OVER (PARTITION BY chargeid ORDER BY changeid) AS was_paid_at
FROM (${distinct_changes})
LEFT JOIN (SELECT chargeid, max(realpaiddate) AS exported FROM repay_schedule GROUP BY chargeid)
USING (chargeid)
QUALIFY was_paid_at IS NOT NULL AND realpaiddate IS NULL AND changetype <> 'D'
