WITH owners AS (
    SELECT applyid, dt, min(fininstid) AS owner
    FROM contracts
    WHERE fininstid IS NOT NULL
    GROUP BY applyid, dt
), first_owners AS (SELECT applyid, arg_min(owner, dt) AS first_owner FROM owners GROUP BY applyid)
SELECT date_trunc('month', paid_day)::DATE AS paid_month, coalesce(owner, first_owner) AS fininstid,
       count(*) AS n_payments,
       coalesce(sum(amount) FILTER (paytype IN (12, 14)), 0)::DECIMAL(28, 2) AS principal,
       coalesce(sum(amount) FILTER (paytype IN (13, 22)), 0)::DECIMAL(28, 2) AS interest,
       (coalesce(sum(amount), 0) - principal - interest)::DECIMAL(28, 2) AS other_amount
FROM (${normalize_schedule}) AS payments
LEFT JOIN first_owners USING (applyid)
ASOF LEFT JOIN owners ON owners.applyid = payments.applyid AND owners.dt <= paid_day
WHERE paid_day IS NOT NULL
GROUP BY paid_month, fininstid
