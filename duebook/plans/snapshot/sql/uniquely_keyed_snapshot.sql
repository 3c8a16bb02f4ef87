SELECT * FROM (${delinquency_snapshot}) QUALIFY count(applyid) OVER (PARTITION BY applyid) = 1
