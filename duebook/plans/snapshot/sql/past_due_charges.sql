SELECT * FROM (${matured_charges}) WHERE paid_day IS NULL AND seqno > 0
