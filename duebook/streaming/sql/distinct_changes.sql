SELECT DISTINCT *, changetype = 'U' AND realpaiddate IS NOT NULL AS paid,
       (changetype = 'U' AND realpaiddate IS NULL AND resultflg IN (2, 3, 4)) IS TRUE AS failed
FROM schedule_changes
