WITH register AS (SELECT * FROM contracts WHERE dt = DATE '2020-03-15'),
counts AS (
    SELECT applyid,
           EXISTS (FROM register r WHERE r.applyid = ids.applyid) AS registered,
           EXISTS (FROM register r WHERE r.applyid = ids.applyid AND closedate IS NULL) AS is_open,
           (SELECT count(*) FROM repay_schedule s WHERE s.applyid = ids.applyid) AS n_charges,
           (SELECT count(*) FROM partner_terms t WHERE t.applyid = ids.applyid) AS n_terms,
           (SELECT count(*) FROM partner_plan p WHERE p.applyid = ids.applyid) AS n_headers
    FROM (
        SELECT applyid FROM register UNION SELECT applyid FROM repay_schedule
        UNION SELECT applyid FROM partner_terms UNION SELECT applyid FROM partner_plan
    ) AS ids
), findings AS (
    SELECT applyid, unnest([
        CASE WHEN n_charges + n_terms > 0 AND NOT registered THEN 'no_contract' END,
        CASE WHEN n_charges + n_terms = 0 AND is_open THEN 'no_ledger' END,
        CASE WHEN n_charges > 0 AND n_terms > 0 THEN 'both_ledgers' END,
        CASE WHEN n_terms > 0 AND n_headers = 0 THEN 'no_header' END,
        CASE WHEN n_terms = 0 AND n_headers > 0 THEN 'no_terms' END
    ]) AS finding, n_charges, n_terms, n_headers
    FROM counts
)
SELECT * FROM findings WHERE finding IS NOT NULL
