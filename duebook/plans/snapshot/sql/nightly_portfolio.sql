-- The nightly job's funders, interest and collection fee types, and excluded codes.
SELECT [4, 5, 6] AS funders, [13, 22] AS interest_types, [2, 3, 4, 5, 6, 7] AS collection_types,
       (SELECT coalesce(list(applycd), []) FROM excluded_codes) AS excluded
