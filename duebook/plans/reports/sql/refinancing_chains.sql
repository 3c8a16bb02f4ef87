WITH RECURSIVE codes AS (SELECT DISTINCT applyid, applycd FROM contracts WHERE applyid IS NOT NULL),
reachable AS (
    SELECT applyid, applyid AS member FROM codes
    UNION
    SELECT reachable.applyid, other.applyid
    FROM reachable
    JOIN codes AS own ON own.applyid = member AND own.applycd <> ''
    JOIN codes AS other ON other.applycd = own.applycd
)
SELECT applyid, min(member) AS chain_id, count(*) AS chain_size,
       coalesce(sum(unpaid), 0)::DECIMAL(28, 2) AS chain_principal
FROM reachable
LEFT JOIN (
    SELECT applyid AS member, sum(amount) AS unpaid
    FROM repay_schedule
    WHERE paytype IN (12, 14) AND realpaiddate IS NULL
    GROUP BY applyid
) USING (member)
GROUP BY applyid
