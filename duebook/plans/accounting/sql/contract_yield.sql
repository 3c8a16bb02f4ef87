-- Bisection on log(1 + rate).
WITH RECURSIVE terms AS (
    SELECT applyid, seqno, sum(amount) AS cash, sum(amount) FILTER (paytype IN (12, 14)) AS capital
    FROM repay_schedule
    WHERE paytype IN (12, 13, 14, 22) AND seqno > 0 AND amount > 0 AND applyid IS NOT NULL
    GROUP BY applyid, seqno
), brackets AS (
    SELECT applyid, sum(capital)::DECIMAL(28, 2) AS financed, count(*) AS n_terms, 0 AS step,
           0::DOUBLE AS low, ln(sum(cash) / financed) AS width
    FROM terms
    GROUP BY applyid
    HAVING financed > 0
    UNION ALL
    SELECT applyid, financed, n_terms, step + 1,
           CASE WHEN sum(cash * exp(-(low + width / 2) * seqno)) >= financed
                THEN low + width / 2 ELSE low END,
           width / 2
    FROM brackets JOIN terms USING (applyid)
    WHERE step < 70
    GROUP BY applyid, financed, n_terms, step, low, width
)
SELECT applyid, financed, n_terms, exp(low) - 1 AS monthly_rate FROM brackets WHERE step = 70
