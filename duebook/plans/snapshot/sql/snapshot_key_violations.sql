SELECT applyid, count(*) AS n_rows, count(*) FILTER (branch = 'inhouse') AS n_inhouse,
       count(*) FILTER (branch = 'partner') AS n_partner, count(DISTINCT applycd) AS n_codes
FROM (${combine_portfolios})
GROUP BY applyid
HAVING count(applyid) <> 1
