WITH changes AS (${distinct_changes})
SELECT failure.changeid, failure.chargeid, failure.applyid, failure.amount,
       failure.changedat AS failed_at, min(payment.changeid) AS recovery_changeid,
       arg_min(payment.changedat, payment.changeid) AS recovered_at
FROM changes AS failure
LEFT JOIN changes AS payment
  ON payment.paid AND payment.chargeid = failure.chargeid AND payment.changeid > failure.changeid
 AND payment.changedat BETWEEN failure.changedat AND failure.changedat + INTERVAL 168 HOUR
WHERE failure.failed
GROUP BY ALL
