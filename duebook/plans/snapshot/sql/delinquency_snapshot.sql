SELECT * EXCLUDE (branch) FROM (${combine_portfolios})
