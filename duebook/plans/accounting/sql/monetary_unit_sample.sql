WITH items AS (
    SELECT chargeid, min(applyid) AS applyid, sum(amount)::DECIMAL(28, 2) AS book_value,
           (sum(book_value) OVER (ORDER BY chargeid))::DECIMAL(28, 2) AS running_value,
           (floor(running_value)::HUGEINT + 50000) // 100000 AS points
    FROM repay_schedule
    WHERE realpaiddate IS NULL AND amount > 0
    GROUP BY chargeid
)
SELECT * EXCLUDE (points), (points - lag(points, 1, 0) OVER (ORDER BY chargeid))::BIGINT AS n_hits
FROM items
QUALIFY n_hits > 0
