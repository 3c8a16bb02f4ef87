SELECT * FROM (${past_due_charges}) ANTI JOIN (${waived_terms}) USING (applyid, seqno)
