-- Each religion's reach and the national case rate of its average adherent.
-- uses: country_facts, religion_share
SELECT
    religion, count(*) AS countries, sum(adherents)::BIGINT AS believers,
    count(*) FILTER (2 * adherents::HUGEINT > population) AS majority_countries,
    sum(adherents * incidence) / sum(adherents) AS weighted_incidence
FROM (
    SELECT country, religion, max(rel_pop) AS adherents
    FROM religion_share
    WHERE religion IS NOT NULL AND rel_pop > 0
    GROUP BY ALL
)
JOIN country_facts USING (country)
WHERE incidence IS NOT NULL
GROUP BY religion
