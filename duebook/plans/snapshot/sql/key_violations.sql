SELECT applyid, n_rows FROM (${snapshot_key_violations})
