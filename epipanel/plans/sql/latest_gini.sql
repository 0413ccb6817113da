-- The last known Gini coefficient of each country that has one.
SELECT country, gini, year AS last_gini
FROM economies
WHERE gini IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC NULLS LAST, gini DESC) = 1
