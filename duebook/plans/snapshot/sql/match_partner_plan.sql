SELECT * FROM (${partner_arrears}) JOIN (${partner_rollup}) USING (applyid)
