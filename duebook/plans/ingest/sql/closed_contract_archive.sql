WITH closed AS (
    SELECT applyid, year(max(closedate))::INT AS close_year
    FROM contracts
    WHERE dt = DATE '2020-03-15'
    GROUP BY applyid
    HAVING count(closedate) = count(*)
)
SELECT CASE WHEN close_year IS NULL THEN 'live' ELSE 'archive' END AS store, close_year,
       count(*) AS n_charges, count(DISTINCT applyid) AS n_contracts,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (realpaiddate IS NULL), 0)::DECIMAL(28, 2) AS unpaid_amount
FROM repay_schedule LEFT JOIN closed USING (applyid)
GROUP BY close_year
