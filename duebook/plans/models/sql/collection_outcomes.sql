SELECT applyid, sum(amount)::DECIMAL(28, 2) AS owed,
       coalesce(sum(amount) FILTER (paid_day <= DATE '2019-11-30' + 90), 0)::DECIMAL(28, 2)
           AS collected
FROM (${instalments})
WHERE amount > 0 AND due_day <= DATE '2019-11-30' + 90
  AND (paid_day IS NULL OR paid_day > DATE '2019-11-30')
  AND applyid IN (SELECT applyid FROM (${instalments}) WHERE due_day <= DATE '2019-11-30')
GROUP BY applyid
