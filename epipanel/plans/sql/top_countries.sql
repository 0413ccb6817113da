-- The ten countries with most cases.
-- uses: country_totals
SELECT
    row_number() OVER (ORDER BY confirmed_total DESC NULLS LAST, country NULLS LAST)::INTEGER
        AS conf_rank,
    country, confirmed_total AS confirmed
FROM country_totals
QUALIFY conf_rank <= 10
