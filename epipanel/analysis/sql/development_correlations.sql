-- Pearson's and Spearman's correlation of total incidence with each indicator.
-- uses: country_facts
WITH pairs AS (
    UNPIVOT (
        SELECT * EXCLUDE (country, population, confirmed_total)
        FROM country_facts
        WHERE incidence IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (incidence)) INTO NAME indicator VALUE level
), ranked AS (
    SELECT
        *,
        (rank() OVER by_level + count(*) OVER by_level) / 2 AS level_rank,
        (rank() OVER by_incidence + count(*) OVER by_incidence) / 2 AS incidence_rank
    FROM pairs
    WINDOW
        by_level AS (PARTITION BY indicator ORDER BY level),
        by_incidence AS (PARTITION BY indicator ORDER BY incidence)
), summary AS (
    SELECT
        indicator, count(*) AS countries,
        min(level) < max(level) AND min(incidence) < max(incidence) AS varies,
        corr(level, incidence) AS pearson, corr(level_rank, incidence_rank) AS spearman
    FROM ranked
    GROUP BY indicator
)
SELECT
    indicator, coalesce(countries, 0) AS countries,
    if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman
FROM (
    SELECT unnest([
        'population_density', 'median_age_2018', 'gdp_per_cap', 'gini', 'mortality_under5',
        'life_expectancy_2015', 'life_expectancy_difference'
    ]) AS indicator
)
LEFT JOIN summary USING (indicator)
