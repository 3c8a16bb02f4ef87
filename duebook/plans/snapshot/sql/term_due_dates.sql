SELECT DISTINCT ON (applyid, seqno)
       applyid, seqno, due_day AS duedate, (DATE '2020-03-15' - due_day)::INT AS overduedays
FROM (${normalize_schedule})
ORDER BY due_day NULLS LAST
