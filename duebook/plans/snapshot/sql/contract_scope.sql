WITH progress AS (
    SELECT applyid, applycd, max(dt) AS last_seen,
           max(CASE WHEN dt <> DATE '2020-03-15' THEN 1
                    WHEN closedate IS NOT NULL THEN 2
                    WHEN fininstid IS NULL OR fininstid NOT IN (4, 5, 6) THEN 3
                    WHEN applycd IS NULL THEN 4
                    WHEN applycd IN (SELECT applycd FROM excluded_codes) THEN 5
                    ELSE 6 END) AS reached
    FROM contracts
    GROUP BY applyid, applycd
)
SELECT applyid, applycd,
       ['absent', 'closed', 'other_funder', 'no_code', 'excluded', 'in_scope'][reached] AS verdict,
       last_seen,
       (SELECT count(*) FROM repay_schedule s WHERE s.applyid = progress.applyid) AS n_charges
FROM progress
