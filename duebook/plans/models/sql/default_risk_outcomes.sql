SELECT applyid, went_bad FROM (${performing_contracts})
