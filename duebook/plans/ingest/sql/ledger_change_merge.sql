SELECT * FROM repay_schedule ANTI JOIN schedule_changes USING (chargeid)
UNION ALL BY NAME
SELECT * EXCLUDE (changeid, changetype, changedat, receivedat)
FROM schedule_changes
QUALIFY row_number() OVER (PARTITION BY chargeid ORDER BY changeid DESC) = 1 AND changetype <> 'D'
