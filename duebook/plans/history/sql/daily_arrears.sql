SELECT calendar_day, count(applyid) AS n_charges, count(DISTINCT applyid) AS n_contracts,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS overdue_amount
FROM (${calendar_days}) LEFT JOIN (${days_in_arrears}) USING (calendar_day)
GROUP BY calendar_day
