WITH sorted AS (
    SELECT due_month, count(*) AS n_late, list_sort(list((paid_day - due_day)::INT)) AS delays
    FROM (SELECT *, date_trunc('month', due_day)::DATE AS due_month FROM (${instalments}))
    WHERE paid_day > due_day
    GROUP BY ROLLUP (due_month)
)
SELECT due_month, n_late, delays[(n_late * 50 + 99) // 100] AS p50,
       delays[(n_late * 90 + 99) // 100] AS p90, delays[(n_late * 99 + 99) // 100] AS p99
FROM sorted
WHERE n_late > 0
