SELECT applyid, header_principal, header_interest,
       coalesce(sum(termovdprin), 0)::DECIMAL(28, 2) AS terms_principal,
       coalesce(sum(termovdint), 0)::DECIMAL(28, 2) AS terms_interest,
       (header_principal - terms_principal)::DECIMAL(28, 2) AS principal_gap,
       (header_interest - terms_interest)::DECIMAL(28, 2) AS interest_gap
FROM (
    SELECT DISTINCT applyid, coalesce(ovdprin, 0) AS header_principal,
           coalesce(ovdint, 0) AS header_interest
    FROM partner_plan
    WHERE applyid IS NOT NULL
)
LEFT JOIN partner_terms USING (applyid)
GROUP BY applyid, header_principal, header_interest
HAVING principal_gap <> 0 OR interest_gap <> 0
