SELECT applyid, (DATE '2020-01-31' - min(due_day))::INT AS overduedays,
       count(*) FILTER (paid_day <= DATE '2020-01-31' + 30) = count(*) AS cured
FROM (${instalments})
WHERE due_day < DATE '2020-01-31' AND (paid_day IS NULL OR paid_day > DATE '2020-01-31')
GROUP BY applyid
HAVING overduedays <= 90
