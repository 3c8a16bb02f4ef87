-- The measures from the partner bank's terms on each of `run_days`.
WITH contributions AS (
    SELECT run_day, applyid, applycd, status, termno, termenddate,
           termnomprin + termnomint AS nominal,
           termovdprin + termovdint AS late,
           paidprinbal + paidintbal AS paid,
           CASE WHEN status <> 'clear' THEN termnomprin + termovdprin ELSE 0 END AS principal,
           CASE WHEN status <> 'clear' THEN termnomint + termovdint ELSE 0 END AS interest,
           CASE WHEN termenddate >= run_day THEN nominal + late ELSE 0 END AS upcoming,
           CASE WHEN termenddate < run_day THEN nominal + paid ELSE 0 END AS receivable,
           CASE WHEN termenddate < run_day THEN paid ELSE 0 END AS received
    FROM partner_terms, run_days
)
SELECT run_day, applyid, applycd,
       count(*) FILTER (status = 'ovd') AS dueterms,
       count(*) FILTER (status <> 'clear') AS remaincount,
       sum(principal)::DECIMAL(28, 2) AS remainseed,
       sum(interest)::DECIMAL(28, 2) AS remaininterest,
       count(*) FILTER (status = 'clear') AS leasehold,
       sum(upcoming)::DECIMAL(28, 2) AS remainamount,
       sum(receivable)::DECIMAL(28, 2) AS receiverefundamount,
       sum(received)::DECIMAL(28, 2) AS realreceiverefundamount,
       min(termenddate) FILTER (late > 0) AS duedate,
       min(termno) FILTER (late > 0) AS dueseqno,
       max(termenddate) FILTER (late > 0) AS maxduedate,
       (run_day - duedate)::INT AS overduedays
FROM contributions
GROUP BY run_day, applyid, applycd
