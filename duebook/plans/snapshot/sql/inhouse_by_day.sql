-- The in-house snapshot of `portfolio` over `charges` on each of `run_days`.
SELECT * REPLACE (
    coalesce(legalfee, 0) AS legalfee, coalesce(collectfee, 0) AS collectfee,
    coalesce(overduefine, 0) AS overduefine,
    coalesce(receiverefundamount, 0) AS receiverefundamount, coalesce(chuckflg, 0) AS chuckflg,
    coalesce(dueterms, 0) AS dueterms, coalesce(leasehold, 0) AS leasehold
)
FROM (${inhouse_measures})
