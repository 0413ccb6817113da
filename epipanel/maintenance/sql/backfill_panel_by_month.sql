-- What each monthly piece of the panel holds.
-- uses: build_panel
SELECT
    date_trunc('month', date)::DATE AS month, count(*) AS panel_rows,
    count(DISTINCT country) AS countries, count(avg_temp) AS weather_rows,
    (sum(confirmed) FILTER (copy = 1))::BIGINT AS confirmed_total
FROM (SELECT *, row_number() OVER (PARTITION BY date, country, confirmed) AS copy FROM build_panel)
GROUP BY month
