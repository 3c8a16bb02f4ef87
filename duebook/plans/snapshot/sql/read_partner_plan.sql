SELECT * FROM partner_plan
