WITH terms AS (
    SELECT min(due_day) AS due, count(*) FILTER (paid_day <= DATE '2020-03-15') = count(*) AS cured,
           (CASE WHEN cured THEN max(paid_day) ELSE DATE '2020-03-15' END - due)::INT AS days_late
    FROM (${instalments})
    GROUP BY applyid, seqno
    HAVING due < DATE '2020-03-15' AND NOT (cured AND max(paid_day) <= due)
), steps AS (
    SELECT days_late, (sum(count(*)) OVER (ORDER BY days_late DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (cured) AS n_cured, count(*) FILTER (NOT cured) AS n_censored
    FROM terms
    GROUP BY days_late
)
SELECT *, product(1 - n_cured / n_at_risk) OVER (ORDER BY days_late) AS still_unpaid FROM steps
