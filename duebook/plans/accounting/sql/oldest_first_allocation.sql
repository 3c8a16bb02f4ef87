WITH taken AS (SELECT * FROM (${instalments}) WHERE amount > 0),
dues AS (
    SELECT applyid, due_day, sum(amount) AS owed,
           sum(owed) OVER (PARTITION BY applyid ORDER BY due_day) AS owed_so_far
    FROM taken
    GROUP BY applyid, due_day
), receipts AS (
    SELECT applyid, paid_time, sum(amount) AS cash,
           sum(cash) OVER (PARTITION BY applyid ORDER BY paid_time) AS cash_so_far
    FROM taken
    WHERE paid_time IS NOT NULL
    GROUP BY applyid, paid_time
)
SELECT applyid, paid_time AS paid_at, due_day,
       (least(owed_so_far, cash_so_far) - greatest(owed_so_far - owed, cash_so_far - cash))
           ::DECIMAL(28, 2) AS allocated,
       (paid_time::DATE - due_day)::INT AS days_late
FROM dues JOIN receipts USING (applyid)
WHERE allocated > 0
