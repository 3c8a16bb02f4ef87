WITH days AS (
    SELECT dt, sum(copies)::BIGINT AS n_rows,
           coalesce(sum(copies) FILTER (applyid IS NULL), 0)::BIGINT AS n_null_ids,
           count(applyid) AS n_contracts, count(applyid) FILTER (copies > 1) AS n_repeated,
           list(applyid) AS ids
    FROM (SELECT dt, applyid, count(*) AS copies FROM contracts GROUP BY dt, applyid)
    GROUP BY dt
)
SELECT days.* EXCLUDE (ids), (days.dt - earlier.dt)::INT AS days_since_previous,
       list_unique(days.ids || earlier.ids)::BIGINT - earlier.n_contracts AS n_added,
       n_added + earlier.n_contracts - days.n_contracts AS n_dropped
FROM days ASOF LEFT JOIN days AS earlier ON days.dt > earlier.dt
