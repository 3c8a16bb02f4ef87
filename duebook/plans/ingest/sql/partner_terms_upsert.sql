WITH winners AS (
    SELECT * EXCLUDE (lineid, problem)
    FROM (${partner_feed_ingest})
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY applyid, termno ORDER BY filedate DESC, lineid DESC) = 1
)
SELECT * FROM partner_terms ANTI JOIN winners USING (applyid, termno)
UNION ALL BY NAME
SELECT * FROM winners
