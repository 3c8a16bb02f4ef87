WITH marks AS (
    SELECT applyid, month_end,
           least(count(DISTINCT seqno) FILTER (is_open AND due_day < month_end), 7) AS digit,
           CASE WHEN min(due_day) > month_end THEN '/'
                WHEN NOT bool_or(is_open) THEN 'C'
                WHEN digit = 0 THEN 'N'
                ELSE digit::VARCHAR END AS mark
    FROM (${instalments_at_month_ends})
    WHERE month_end >= DATE '2018-03-31'
    GROUP BY applyid, month_end
)
SELECT applyid, string_agg(mark, '' ORDER BY month_end) AS profile,
       (count(*) FILTER (digit > 0))::INT AS months_late, max(digit)::INT AS worst
FROM marks
GROUP BY applyid
