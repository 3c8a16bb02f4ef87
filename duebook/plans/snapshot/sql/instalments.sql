SELECT *, paytype IN (12, 14) AS is_capital
FROM (${normalize_schedule})
WHERE paytype IN (12, 13, 14, 22) AND seqno > 0 AND applyid IS NOT NULL AND due_day IS NOT NULL
