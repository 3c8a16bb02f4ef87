-- The in-house measures of `portfolio` over `charges` on each of `run_days`, without defaults.
WITH covered AS (
    SELECT DISTINCT run_day, applyid, applycd
    FROM contracts JOIN run_days ON dt = run_day, portfolio
    WHERE closedate IS NULL AND list_contains(funders, fininstid)
      AND applycd IS NOT NULL AND NOT list_contains(excluded, applycd)
), balances AS (
    SELECT run_day, applyid, applycd,
           sum(CASE unpaid_kind WHEN 'principal' THEN amount ELSE 0 END) AS principal,
           sum(CASE unpaid_kind WHEN 'interest' THEN amount ELSE 0 END) AS interest,
           sum(CASE unpaid_kind WHEN 'balloon' THEN amount ELSE 0 END) AS balloon,
           sum(CASE unpaid_kind WHEN 'legal' THEN amount ELSE 0 END) AS legal,
           sum(CASE unpaid_kind WHEN 'collection' THEN amount ELSE 0 END) AS collection,
           sum(CASE WHEN unpaid_kind IN ('principal', 'interest', 'balloon') AND due_day >= run_day
                    THEN amount ELSE 0 END) AS upcoming,
           sum(CASE WHEN kind IN ('principal', 'interest') AND paid_day IS NOT NULL
                    THEN amount ELSE 0 END) AS received,
           count(*) FILTER (unpaid_kind = 'principal') AS n_principal,
           count(*) FILTER (unpaid_kind = 'balloon') AS n_balloon,
           count(DISTINCT seqno) FILTER (kind IN ('principal', 'balloon') AND paid_day IS NOT NULL)
               AS n_repaid,
           count(paid_day) FILTER (kind IN ('principal', 'balloon')) > 0 AS has_repaid,
           max(paid_time) AS last_paid
    FROM covered LEFT JOIN (${classified_charges}) USING (run_day, applyid)
    GROUP BY run_day, applyid, applycd
)
SELECT run_day, applyid, applycd,
       principal::DECIMAL(28, 2) AS remainseed,
       interest::DECIMAL(28, 2) AS remaininterest,
       balloon::DECIMAL(28, 2) AS remainremain,
       coalesce(nullif(n_principal, 0), n_balloon) AS remaincount,
       received::DECIMAL(28, 2) AS realreceiverefundamount,
       upcoming::DECIMAL(28, 2) AS remainamount,
       legal::DECIMAL(28, 2) AS legalfee,
       collection::DECIMAL(28, 2) AS collectfee,
       last_paid AS recentdeducttime,
       overduefine, receiverefundamount, dueseqno, chuckflg, dueinterest, dueremain, dueseed,
       dueterms, maxduedate, duedate, overduedays,
       CASE WHEN has_repaid THEN n_repaid END AS leasehold
FROM balances
LEFT JOIN (${receivables_by_day}) USING (run_day, applyid)
LEFT JOIN (${arrears_by_day}) USING (run_day, applyid)
