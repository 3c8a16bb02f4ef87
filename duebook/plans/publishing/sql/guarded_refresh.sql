WITH both_days AS (${last_two_snapshots}),
kept AS (
    SELECT CASE count(*) WHEN 0 THEN DATE '2020-03-15' ELSE DATE '2020-03-14' END AS run_day
    FROM both_days
    WHERE run_day = DATE '2020-03-15' AND NOT has_key
)
SELECT * EXCLUDE (has_key) FROM both_days SEMI JOIN kept USING (run_day) WHERE has_key
