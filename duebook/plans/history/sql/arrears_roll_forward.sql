WITH sums AS (
    SELECT book_month,
           sum(amount) FILTER (due_day + 1 < book_month) AS opening,
           sum(amount) FILTER (due_day + 1 >= book_month) AS fell_overdue,
           sum(amount) FILTER (paid_day <= month_end) AS cured,
           sum(amount) FILTER (paid_day IS NULL OR paid_day > month_end) AS closing
    FROM (${book_months})
    LEFT JOIN (SELECT * FROM (${instalments}) WHERE paid_day IS NULL OR paid_day > due_day + 1)
      ON due_day < month_end AND (paid_day IS NULL OR paid_day >= book_month)
    GROUP BY book_month
)
SELECT book_month, coalesce(COLUMNS(* EXCLUDE (book_month)), 0)::DECIMAL(28, 2) FROM sums
