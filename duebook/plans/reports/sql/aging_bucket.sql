CASE WHEN overduedays > 90 THEN '91+' WHEN overduedays > 60 THEN '61-90'
     WHEN overduedays > 30 THEN '31-60' WHEN overduedays > 0 THEN '1-30' ELSE 'current' END
