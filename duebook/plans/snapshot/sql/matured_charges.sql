SELECT * FROM (${normalize_schedule}) WHERE due_day < DATE '2020-03-15' AND repaymonth <= '202003'
