WITH keyed AS (SELECT * EXCLUDE (has_key) FROM (${last_two_snapshots}) WHERE has_key),
texts AS (SELECT run_day, applyid, COLUMNS(* EXCLUDE (run_day, applyid))::VARCHAR FROM keyed),
differing AS (
    SELECT applyid, name
    FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (run_day, applyid))))
    GROUP BY applyid, name
    HAVING count(DISTINCT [value]) = 2
),
sides AS (
    SELECT applyid,
           CASE WHEN count(*) = 2 THEN 'update'
                WHEN min(run_day) = DATE '2020-03-15' THEN 'insert'
                ELSE 'delete' END AS change_kind,
           min(overduedays) FILTER (run_day = DATE '2020-03-14') AS old_overduedays,
           min(overduedays) FILTER (run_day = DATE '2020-03-15') AS new_overduedays
    FROM keyed
    GROUP BY applyid
)
SELECT applyid, change_kind, changed_columns, old_overduedays, new_overduedays
FROM sides
LEFT JOIN (
    SELECT applyid, string_agg(name, ',' ORDER BY name) AS changed_columns
    FROM differing
    GROUP BY applyid
) USING (applyid)
WHERE change_kind <> 'update' OR changed_columns IS NOT NULL
