WITH banded AS (
    SELECT went_bad, unnest(['overduedays', 'late_terms', 'age']) AS trait,
           unnest([(days_overdue + 9) // 10, least(n_late, 5), least(days_old // 180, 5)])::INT
               AS band
    FROM (${performing_contracts})
), shares AS (
    SELECT trait, band, count(*) FILTER (NOT went_bad) AS n_good,
           count(*) FILTER (went_bad) AS n_bad,
           (n_good + 0.5) / sum(n_good + 0.5) OVER (PARTITION BY trait) AS good,
           (n_bad + 0.5) / sum(n_bad + 0.5) OVER (PARTITION BY trait) AS bad
    FROM banded
    GROUP BY trait, band
)
SELECT trait, band, n_good, n_bad, ln(good / bad) AS woe,
       sum((good - bad) * woe) OVER (PARTITION BY trait) AS information_value
FROM shares
