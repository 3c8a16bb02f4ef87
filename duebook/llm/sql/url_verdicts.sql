WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT a.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) best ON true
