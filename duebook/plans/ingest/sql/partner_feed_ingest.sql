WITH split AS (
    SELECT lineid, filedate,
           [nullif(trim(piece, ' '), '') FOR piece IN string_split(rawline, '|')] AS texts
    FROM partner_feed
), judged AS (
    SELECT lineid, filedate,
           CASE WHEN len(texts) IS DISTINCT FROM 11 THEN 'field_count'
                WHEN (texts[1] SIMILAR TO '\d{1,18}' AND texts[3] SIMILAR TO '\d{1,9}') IS NOT TRUE
                THEN 'bad_key'
                WHEN texts[5] NOT SIMILAR TO '\d{4}-\d\d-\d\d' OR texts[5] < '0001'
                  OR (texts[5] IS NOT NULL AND try_cast(texts[5] AS DATE) IS NULL)
                THEN 'bad_date'
                WHEN len([t FOR t IN texts[6:] IF t NOT SIMILAR TO '-?\d{1,16}(\.\d{1,2})?']) > 0
                THEN 'bad_amount' END AS problem,
           CASE WHEN problem IS NULL THEN texts END AS good
    FROM split
)
SELECT lineid, filedate, problem, good[1]::BIGINT AS applyid, good[2] AS applycd,
       good[3]::INT AS termno, good[4] AS status, good[5]::DATE AS termenddate,
       good[6]::DECIMAL(18, 2) AS termnomprin, good[7]::DECIMAL(18, 2) AS termnomint,
       good[8]::DECIMAL(18, 2) AS termovdprin, good[9]::DECIMAL(18, 2) AS termovdint,
       good[10]::DECIMAL(18, 2) AS paidprinbal, good[11]::DECIMAL(18, 2) AS paidintbal
FROM judged
