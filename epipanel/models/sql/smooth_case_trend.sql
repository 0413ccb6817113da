-- Holt's linear smoothing of each country's reported days, step by step.
-- uses: country_days
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date) AS step FROM country_days
), walk AS (
    SELECT *, greatest(cases, 0)::DOUBLE AS level, 0::DOUBLE AS trend FROM steps WHERE step = 1
    UNION ALL
    SELECT
        steps.*,
        0.3::DOUBLE * greatest(steps.cases, 0) + 0.7 * (level + trend) AS new_level,
        0.1 * (new_level - level) + 0.9 * trend
    FROM walk
    JOIN steps ON steps.country = walk.country AND steps.step = walk.step + 1
)
SELECT * EXCLUDE (step) FROM walk
