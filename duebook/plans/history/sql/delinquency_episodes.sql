WITH runs AS (
    SELECT *, calendar_day - (dense_rank() OVER (PARTITION BY applyid ORDER BY calendar_day))::INT
               AS run
    FROM (${days_in_arrears})
)
SELECT applyid, (row_number() OVER in_time)::INT AS episode_no, min(calendar_day) AS first_day,
       max(calendar_day) AS last_day, count(DISTINCT seqno) AS n_terms,
       max(calendar_day) = DATE '2020-03-15' AS ongoing,
       (min(calendar_day) - lag(max(calendar_day)) OVER in_time - 1)::INT AS clean_days_before
FROM runs
GROUP BY applyid, run
WINDOW in_time AS (PARTITION BY applyid ORDER BY run)
