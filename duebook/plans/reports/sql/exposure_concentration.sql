SELECT applyid, exposure, row_number() OVER ranking AS place,
       (sum(exposure) OVER ranking)::DECIMAL(28, 2) AS running_exposure,
       sum(exposure) OVER ranking / sum(exposure) OVER () AS running_share
FROM (
    SELECT applyid, list_sum([remainseed, remainremain])::DECIMAL(28, 2) AS exposure
    FROM (${uniquely_keyed_snapshot})
)
WHERE exposure > 0
WINDOW ranking AS (ORDER BY exposure DESC, applyid)
