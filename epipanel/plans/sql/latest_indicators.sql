-- Each country's last known Gini coefficient and child mortality, with their years.
-- uses: latest_gini, latest_child_mortality
SELECT
    coalesce(g.country, m.country) AS country, gini, last_gini, mortality_under5, last_mortality_u5
FROM latest_gini AS g
FULL JOIN latest_child_mortality AS m ON g.country IS NOT DISTINCT FROM m.country
