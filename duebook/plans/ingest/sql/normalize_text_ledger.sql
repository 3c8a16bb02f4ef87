WITH parsed AS (
    SELECT *,
           [CASE WHEN trim(text) SIMILAR TO
                      '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
                  AND trim(text, ' ') = trim(text) AND trim(text) >= '0001'
                 THEN try_cast(trim(text) AS TIMESTAMP) END
            FOR text IN [repaydate, realpaiddate]] AS times
    FROM legacy_schedule
)
SELECT applyid, seqno, paytype, amount, resultflg, times[1]::DATE AS due_day,
       times[2]::DATE AS paid_day, times[2] AS paid_time, repaymonth::VARCHAR AS repaymonth,
       list_count(times) < list_count([repaydate, realpaiddate]) AS unreadable
FROM parsed
