WITH daily AS (
    SELECT DISTINCT ON (applyid, dt) applyid, dt, applycd, closedate, fininstid
    FROM contracts
    WHERE applyid IS NOT NULL
    ORDER BY applycd NULLS LAST, closedate NULLS LAST, fininstid NULLS LAST
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY applyid ORDER BY dt)
           - row_number() OVER (PARTITION BY applyid, applycd, closedate, fininstid ORDER BY dt)
               AS run
    FROM daily
)
SELECT applyid, (row_number() OVER in_time)::INT AS version_no, applycd, closedate, fininstid,
       min(dt) AS valid_from, lead(min(dt)) OVER in_time AS valid_to, count(*) AS n_days
FROM runs
GROUP BY applyid, applycd, closedate, fininstid, run
WINDOW in_time AS (PARTITION BY applyid ORDER BY min(dt))
