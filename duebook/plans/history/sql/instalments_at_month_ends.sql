SELECT *, paid_day IS NULL OR paid_day > month_end AS is_open
FROM (${instalments}), (${book_months})
