SELECT CASE paytype WHEN 16 THEN 'penalty' WHEN 9 THEN 'legal' ELSE 'collection' END AS fee_kind,
       date_trunc('quarter', due_day)::DATE AS due_quarter, count(*) AS n_charges,
       count(DISTINCT applyid) AS n_contracts,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS charged,
       coalesce(sum(amount) FILTER (paid_day IS NOT NULL), 0)::DECIMAL(28, 2) AS collected,
       coalesce(sum(amount) FILTER (
           paid_day IS NULL AND paytype = 16 AND (resultflg IS NULL OR resultflg IN (6, 8))
       ), 0)::DECIMAL(28, 2) AS released,
       (charged - collected - released)::DECIMAL(28, 2) AS owed
FROM (${normalize_schedule})
WHERE paytype IN (9, 16) OR paytype BETWEEN 2 AND 7
GROUP BY fee_kind, due_quarter
