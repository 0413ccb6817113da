-- A debt carried day by day from each country's last report to its first.
-- uses: country_days
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY date DESC) AS step FROM country_days
), walk AS (
    SELECT *, greatest(cases, 0) AS adjusted, greatest(-cases, 0) AS debt_left
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT steps.*, greatest(steps.cases - debt_left, 0), greatest(debt_left - steps.cases, 0)
    FROM walk
    JOIN steps ON steps.country = walk.country AND steps.step = walk.step + 1
)
SELECT * EXCLUDE (step) FROM walk
