WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY chargeid) AS n_copies,
           EXISTS (FROM contracts c WHERE c.applyid = s.applyid) AS id_known,
           EXISTS (FROM contracts c WHERE c.applyid = s.applyid AND c.applycd = s.applycd)
               AS code_known
    FROM repay_schedule s
), problems AS (
    SELECT chargeid, applyid, amount, unnest([
        CASE WHEN applyid IS NULL OR seqno IS NULL OR paytype IS NULL OR amount IS NULL
               OR repaydate IS NULL THEN 'missing_value' END,
        CASE WHEN amount < 0 THEN 'negative_amount' END,
        CASE WHEN (repaymonth SIMILAR TO '\d{6}' AND repaymonth[5:] BETWEEN '01' AND '12')
                  IS NOT TRUE THEN 'bad_month' END,
        CASE WHEN applyid IS NOT NULL AND NOT id_known THEN 'unknown_contract' END,
        CASE WHEN id_known AND applycd IS NOT NULL AND NOT code_known THEN 'code_mismatch' END,
        CASE WHEN n_copies > 1 THEN 'repeated_id' END
    ]) AS problem
    FROM tested
)
SELECT * FROM problems WHERE problem IS NOT NULL
