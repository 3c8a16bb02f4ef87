WITH coming AS (
    SELECT 'inhouse' AS branch, applyid, due_day,
           CASE WHEN paytype IN (12, 14) THEN amount END AS capital_part,
           CASE WHEN paytype IN (13, 22) THEN amount END AS interest_part
    FROM (${normalize_schedule})
    WHERE paid_day IS NULL AND paytype IN (12, 13, 14, 22)
    UNION ALL
    SELECT 'partner', applyid, termenddate, list_sum([termnomprin, termovdprin]),
           list_sum([termnomint, termovdint])
    FROM partner_terms
)
SELECT branch, date_trunc('month', due_day)::DATE AS due_month,
       count(DISTINCT applyid) AS n_contracts,
       coalesce(sum(capital_part), 0)::DECIMAL(28, 2) AS principal,
       coalesce(sum(interest_part), 0)::DECIMAL(28, 2) AS interest,
       (sum(principal + interest) OVER (PARTITION BY branch ORDER BY due_month))::DECIMAL(28, 2)
           AS running_total
FROM coming SEMI JOIN (${open_contracts}) USING (applyid)
WHERE due_day >= DATE '2020-03-15'
GROUP BY branch, due_month
