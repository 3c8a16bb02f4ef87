SELECT start::DATE AS book_month, last_day(start) AS month_end
FROM generate_series(DATE '2017-01-01', DATE '2020-02-01', INTERVAL 1 MONTH) AS months(start)
