-- The lifetime chance is taken after so many months that it no longer moves.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT from_bucket, to_bucket,
           (sum(sum(n_contracts)) OVER (PARTITION BY from_bucket))::BIGINT AS n_moves,
           sum(n_contracts) / sum(sum(n_contracts)) OVER (PARTITION BY from_bucket) AS chance
    FROM (${roll_rates})
    WHERE from_bucket <> '91+'
    GROUP BY from_bucket, to_bucket
), horizons AS (
    SELECT DISTINCT from_bucket, 0 AS horizon_months, n_moves, 0::DOUBLE AS default_chance
    FROM moves
    UNION ALL
    SELECT moves.from_bucket, horizon_months + 1, moves.n_moves,
           sum(CASE to_bucket WHEN '91+' THEN chance
                              WHEN horizons.from_bucket THEN chance * default_chance ELSE 0 END)
    FROM moves JOIN horizons ON horizons.from_bucket IN (moves.from_bucket, moves.to_bucket)
    WHERE horizon_months < 1500
    GROUP BY moves.from_bucket, horizon_months, moves.n_moves
)
SELECT *, max(default_chance) OVER (PARTITION BY from_bucket) AS lifetime_chance
FROM horizons
QUALIFY horizon_months BETWEEN 1 AND 48
