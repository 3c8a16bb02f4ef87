WITH taken AS (
    SELECT chargeid, applyid, paytype, amount
    FROM repay_schedule
    WHERE paytype IN (12, 13, 22) AND seqno > 0 AND applyid IS NOT NULL AND amount IS NOT NULL
), medians AS (
    SELECT applyid, paytype, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
           count(*) AS n_peers
    FROM taken
    GROUP BY applyid, paytype
)
SELECT *,
       CASE WHEN amount > 20 * median_amount::DECIMAL(28, 2) THEN 'high'
            WHEN 20 * amount::DECIMAL(28, 2) < median_amount THEN 'low' END AS deviation
FROM taken JOIN medians USING (applyid, paytype)
WHERE n_peers >= 5 AND median_amount > 0 AND deviation IS NOT NULL
