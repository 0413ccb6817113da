-- Each country's last known life expectancy and its year.
SELECT country, t.life_expectancy, year
FROM life_expectancy AS t
WHERE t.life_expectancy IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country ORDER BY year DESC NULLS LAST, t.life_expectancy DESC
) = 1
