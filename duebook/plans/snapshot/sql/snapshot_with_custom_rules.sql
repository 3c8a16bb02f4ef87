WITH run_days AS (SELECT DATE '2020-02-29' AS run_day),
portfolio AS (
    SELECT [1, 2, 3, 8] AS funders, [13] AS interest_types,
           [2, 3, 4, 5, 6, 7, 8] AS collection_types, []::VARCHAR[] AS excluded
),
charges AS (${normalize_schedule})
SELECT * EXCLUDE (run_day) FROM (${inhouse_by_day})
