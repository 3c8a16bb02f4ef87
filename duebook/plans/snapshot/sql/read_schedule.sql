SELECT * EXCLUDE (chargeid, applycd) FROM repay_schedule
