SELECT *, 'inhouse' AS branch FROM (${inhouse_snapshot})
UNION ALL
SELECT *, 'partner' AS branch FROM (${partner_snapshot})
