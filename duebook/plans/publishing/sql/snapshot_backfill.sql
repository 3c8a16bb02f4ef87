WITH run_days AS (SELECT DISTINCT dt AS run_day FROM contracts)
SELECT * FROM (${snapshot_by_day})
