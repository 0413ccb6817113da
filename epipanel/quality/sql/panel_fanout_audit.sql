-- Each country's case rows against the rows and sums of the panel that is built from them.
-- uses: build_panel, country_totals
SELECT raw.country, case_rows, wide.* EXCLUDE (country), confirmed_total AS safe_total
FROM (SELECT country, count(*) AS case_rows FROM covid19_basic_differences GROUP BY ALL) AS raw
JOIN (
    SELECT
        country, count(*) AS panel_rows, count(DISTINCT entity) AS entities,
        count(DISTINCT religion) AS religions, sum(confirmed)::BIGINT AS plain_total
    FROM build_panel
    GROUP BY country
) AS wide ON wide.country IS NOT DISTINCT FROM raw.country
JOIN country_totals AS totals ON totals.country IS NOT DISTINCT FROM raw.country
