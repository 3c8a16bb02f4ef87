-- The snapshots of the run day and the day before, with whether each row's id is a valid key.
WITH run_days AS (SELECT unnest([DATE '2020-03-14', DATE '2020-03-15']) AS run_day)
SELECT *, count(applyid) OVER (PARTITION BY run_day, applyid) = 1 AS has_key
FROM (${snapshot_by_day})
