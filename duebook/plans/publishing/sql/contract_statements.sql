SELECT applyid, (row_number() OVER (PARTITION BY applyid ORDER BY seqno))::INT AS entry_no, seqno,
       min(repaydate)::DATE AS due_day,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed,
       coalesce(sum(amount) FILTER (realpaiddate IS NOT NULL), 0)::DECIMAL(28, 2) AS paid,
       max(realpaiddate) AS last_paid_at,
       count(*) - count(realpaiddate) AS n_open
FROM repay_schedule
WHERE applyid IS NOT NULL AND seqno IS NOT NULL
GROUP BY applyid, seqno
