WITH dated AS (
    SELECT *,
           min(due_day + 91) FILTER (paid_day IS NULL OR paid_day > due_day + 91)
               OVER (PARTITION BY applyid) AS default_day,
           date_trunc('month', default_day)::DATE AS default_month,
           is_capital AND (paid_day IS NULL OR paid_day > default_day) AS exposed
    FROM (${instalments})
)
SELECT default_month, date_diff('month', default_month, book_month)::INT AS months_since,
       count(DISTINCT applyid) AS n_contracts,
       coalesce(sum(amount) FILTER (exposed), 0)::DECIMAL(28, 2) AS exposure,
       coalesce(sum(amount) FILTER (exposed AND paid_day <= month_end), 0)::DECIMAL(28, 2)
           AS recovered,
       recovered / nullif(exposure, 0) AS recovery_rate
FROM dated JOIN (${book_months}) ON default_month BETWEEN DATE '2017-01-01' AND book_month
GROUP BY default_month, book_month
