WITH states AS (${month_end_delinquency})
SELECT now.month_end, now.bucket AS from_bucket, coalesce(next.bucket, 'settled') AS to_bucket,
       count(*) AS n_contracts,
       n_contracts / sum(n_contracts) OVER (PARTITION BY now.month_end, now.bucket) AS roll_rate
FROM states AS now
LEFT JOIN states AS next
  ON next.applyid = now.applyid AND next.month_end = last_day(now.month_end + 1)
WHERE now.month_end <= DATE '2020-01-31'
GROUP BY now.month_end, now.bucket, next.bucket
