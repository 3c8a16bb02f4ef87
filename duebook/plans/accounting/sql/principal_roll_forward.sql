WITH capital AS (
    SELECT amount, date_trunc('month', due_day) AS due,
           date_trunc('month', min(due_day) OVER (PARTITION BY applyid)) AS entered,
           CASE WHEN paid_day IS NOT NULL THEN greatest(date_trunc('month', paid_day), entered) END
               AS gone
    FROM (${instalments})
    WHERE is_capital AND amount IS NOT NULL
), sums AS (
    SELECT book_month,
           sum(amount) FILTER (entered < book_month) AS opening,
           sum(amount) FILTER (entered = book_month) AS added,
           sum(amount) FILTER (gone = book_month AND due > book_month) AS repaid_early,
           sum(amount) FILTER (gone = book_month AND due = book_month) AS repaid_on_time,
           sum(amount) FILTER (gone = book_month AND due < book_month) AS repaid_late,
           sum(amount) FILTER (gone IS DISTINCT FROM book_month) AS closing
    FROM (${book_months})
    LEFT JOIN capital ON entered <= book_month AND (gone IS NULL OR gone >= book_month)
    GROUP BY book_month
)
SELECT book_month, coalesce(COLUMNS(* EXCLUDE (book_month)), 0)::DECIMAL(28, 2) FROM sums
