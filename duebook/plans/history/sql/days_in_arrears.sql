-- One row for each instalment and each day on which it is in arrears, up to the run day.
SELECT applyid, seqno, amount,
       due_day + unnest(range(1, least(paid_day, DATE '2020-03-16') - due_day))::INT AS calendar_day
FROM (${instalments})
