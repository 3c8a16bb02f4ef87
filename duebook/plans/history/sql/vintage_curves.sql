WITH lives AS (
    SELECT date_trunc('month', min(due_day))::DATE AS vintage,
           min(due_day + 31) FILTER (paid_day IS NULL OR paid_day > due_day + 31) AS bad_day
    FROM (${instalments})
    GROUP BY applyid
)
SELECT vintage, date_diff('month', vintage, book_month)::INT AS age_months, count(*) AS n_contracts,
       count(*) FILTER (bad_day <= month_end) AS n_bad, n_bad / n_contracts AS bad_rate
FROM lives JOIN (${book_months}) ON vintage BETWEEN DATE '2017-01-01' AND book_month
GROUP BY vintage, book_month
