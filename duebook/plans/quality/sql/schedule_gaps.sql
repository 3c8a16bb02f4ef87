WITH terms AS (
    SELECT 'inhouse' AS branch, applyid, seqno AS term FROM repay_schedule WHERE paytype IN (12, 14)
    UNION
    SELECT 'partner', applyid, termno FROM partner_terms
)
SELECT branch, applyid,
       coalesce(max(other.term) FILTER (other.term < terms.term), 0) + 1 AS first_missing,
       terms.term - 1 AS last_missing, max(other.term) AS last_term
FROM terms JOIN terms AS other USING (branch, applyid)
WHERE terms.term > 0 AND other.term > 0
GROUP BY branch, applyid, terms.term
HAVING first_missing <= last_missing
