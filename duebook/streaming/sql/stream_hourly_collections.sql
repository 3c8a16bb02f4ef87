SELECT date_trunc('hour', changedat) AS hour_start, count(*) FILTER (in_time) AS n_changes,
       count(*) FILTER (in_time AND paid) AS n_paid,
       coalesce(sum(amount) FILTER (in_time AND paid), 0)::DECIMAL(28, 2) AS paid_amount,
       count(*) FILTER (in_time AND failed) AS n_failed,
       coalesce(sum(amount) FILTER (in_time AND failed), 0)::DECIMAL(28, 2) AS failed_amount,
       count(*) FILTER (NOT in_time) AS n_late
FROM (SELECT *, receivedat <= changedat + INTERVAL 24 HOUR AS in_time FROM (${distinct_changes}))
GROUP BY hour_start
