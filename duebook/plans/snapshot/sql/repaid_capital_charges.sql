SELECT * FROM (${normalize_schedule}) WHERE paytype IN (12, 14) AND paid_day IS NOT NULL
