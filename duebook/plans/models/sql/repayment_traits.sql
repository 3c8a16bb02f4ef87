SELECT applyid, count(*) FILTER (delay > 0) / count(*) AS late_share,
       1 - count(*) FILTER (paid_day <= DATE '2020-03-15') / count(*) AS unpaid_share,
       avg(delay) AS mean_delay
FROM (
    SELECT *, least(greatest(least(paid_day, DATE '2020-03-15') - due_day, 0), 90) AS delay
    FROM (${instalments})
)
WHERE due_day < DATE '2020-03-15'
GROUP BY applyid
