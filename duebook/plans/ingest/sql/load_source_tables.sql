WITH cells AS (
    SELECT 'contracts' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM contracts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'repay_schedule', * FROM (SELECT COLUMNS(*)::VARCHAR FROM repay_schedule)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'partner_plan', * FROM (SELECT COLUMNS(*)::VARCHAR FROM partner_plan)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'partner_terms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM partner_terms)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows,
       n_rows - count(value) AS n_null, count(DISTINCT value) AS n_distinct
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('contracts', 'repay_schedule', 'partner_plan', 'partner_terms')
GROUP BY table_name, column_name
