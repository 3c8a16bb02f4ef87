SELECT coalesce(book, 'all') AS branch, coalesce(stage, 'all') AS bucket, count(*) AS n_rows,
       sum(list_sum([0, remainseed, remainremain]))::DECIMAL(28, 2) AS principal,
       sum(list_sum([0, dueseed, dueinterest, dueremain]))::DECIMAL(28, 2) AS overdue_amount,
       sum(overduefine)::DECIMAL(28, 2) AS penalties
FROM (SELECT *, branch AS book, ${aging_bucket} AS stage FROM (${combine_portfolios}))
GROUP BY CUBE (book, stage)
HAVING n_rows > 0
