SELECT calendar_day, count(applyid) FILTER (paid_day = calendar_day) AS n_payments,
       count(DISTINCT applyid) FILTER (paid_day > calendar_day - 30) AS payers_30,
       count(DISTINCT applyid) AS payers_90
FROM (${calendar_days})
LEFT JOIN (${normalize_schedule}) ON paid_day BETWEEN calendar_day - 89 AND calendar_day
GROUP BY calendar_day
