WITH attempts AS (
    SELECT *, changedat > lag(changedat) OVER (PARTITION BY applyid ORDER BY changedat)
                          + INTERVAL 30 MINUTE AS breaks
    FROM (${distinct_changes})
    WHERE applyid IS NOT NULL AND (paid OR failed)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY applyid ORDER BY changedat) AS session_no
    FROM attempts
)
SELECT applyid, min(changedat) AS first_at, max(changedat) AS last_at,
       count(*) FILTER (paid) AS n_paid, count(*) FILTER (failed) AS n_failed,
       coalesce(sum(amount) FILTER (paid), 0)::DECIMAL(28, 2) AS paid_amount
FROM numbered
GROUP BY applyid, session_no
