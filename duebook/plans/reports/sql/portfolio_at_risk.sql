WITH held AS (
    SELECT overduedays, list_sum([0, remainseed, remainremain]) AS amount,
           (SELECT min(fininstid) FROM contracts c
            WHERE c.applyid = s.applyid AND dt = DATE '2020-03-15') AS fininstid
    FROM (${delinquency_snapshot}) AS s
)
SELECT fininstid, count(*) AS n_rows, count(*) FILTER (overduedays > 0) AS n_overdue,
       sum(amount)::DECIMAL(28, 2) AS principal,
       coalesce(sum(amount) FILTER (overduedays > 0), 0) / nullif(principal, 0) AS par0,
       coalesce(sum(amount) FILTER (overduedays > 30), 0) / nullif(principal, 0) AS par30,
       coalesce(sum(amount) FILTER (overduedays > 90), 0) / nullif(principal, 0) AS par90
FROM held
GROUP BY fininstid
