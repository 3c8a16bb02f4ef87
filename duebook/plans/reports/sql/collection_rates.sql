SELECT date_trunc('month', due_day)::DATE AS due_month, count(*) AS n_charges,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS billed,
       coalesce(sum(amount) FILTER (delay <= 0), 0)::DECIMAL(28, 2) AS on_time,
       coalesce(sum(amount) FILTER (delay BETWEEN 1 AND 30), 0)::DECIMAL(28, 2) AS within_30,
       coalesce(sum(amount) FILTER (delay > 30), 0)::DECIMAL(28, 2) AS after_30,
       coalesce(sum(amount) FILTER (delay IS NULL), 0)::DECIMAL(28, 2) AS unpaid,
       (billed - unpaid) / nullif(billed, 0) AS collection_rate
FROM (
    SELECT *, CASE WHEN paid_day <= DATE '2020-03-15' THEN paid_day - due_day END AS delay
    FROM (${instalments})
)
WHERE due_day < DATE '2020-03-15'
GROUP BY due_month
