SELECT applyid, month_end,
       greatest(month_end - min(due_day) FILTER (is_open), 0)::INT AS overduedays,
       ${aging_bucket} AS bucket,
       coalesce(sum(amount) FILTER (is_open AND is_capital), 0)::DECIMAL(28, 2) AS principal,
       coalesce(sum(amount) FILTER (is_open AND due_day < month_end), 0)::DECIMAL(28, 2)
           AS overdue_amount
FROM (${instalments_at_month_ends})
GROUP BY applyid, month_end
HAVING bool_or(is_open) AND min(due_day) <= month_end
