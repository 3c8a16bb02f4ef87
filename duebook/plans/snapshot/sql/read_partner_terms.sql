SELECT * FROM partner_terms
