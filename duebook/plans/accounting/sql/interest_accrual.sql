WITH interest AS (SELECT * FROM (${instalments}) WHERE NOT is_capital AND amount > 0),
periods AS (
    SELECT interest.*,
           interest.due_day - coalesce(earlier.due_day, interest.due_day - INTERVAL 1 MONTH)::DATE
               AS n_days
    FROM interest ASOF LEFT JOIN interest AS earlier
      ON earlier.applyid = interest.applyid AND earlier.due_day < interest.due_day
), days AS (SELECT *, unnest(range(n_days))::INT AS days_before FROM periods)
SELECT date_trunc('month', due_day - days_before)::DATE AS book_month,
       count(DISTINCT applyid) AS n_contracts, fsum(amount / n_days) AS accrued,
       coalesce(sum(amount) FILTER (days_before = 0), 0)::DECIMAL(28, 2) AS billed
FROM days
GROUP BY book_month
