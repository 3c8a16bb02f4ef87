SELECT applyid, applycd, dt, closedate, fininstid FROM contracts
