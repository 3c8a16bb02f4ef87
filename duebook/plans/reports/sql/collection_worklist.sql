WITH candidates AS (
    SELECT ${aging_bucket} AS bucket, applyid, applycd,
           list_sum([dueseed, dueinterest, dueremain, overduefine, legalfee, collectfee])
               ::DECIMAL(28, 2) AS amount_to_collect,
           overduedays, dueterms, recentdeducttime
    FROM (${uniquely_keyed_snapshot})
    WHERE amount_to_collect > 0 AND overduedays > 0
)
SELECT bucket,
       (row_number() OVER (PARTITION BY bucket ORDER BY amount_to_collect DESC, applyid))::INT
           AS priority,
       * EXCLUDE (bucket)
FROM candidates
QUALIFY priority <= 20
