-- One row per country and day with cases, tests, calendar and the capital's weather.
-- uses: country_days, populations, national_population, country_profile, daily_weather
SELECT
    days.country, days.date, cases, tests_performed, population,
    cases * 1e6 / population AS incidence,
    (isodow(days.date) >= 6)::INTEGER AS weekend,
    (quarter(days.date) - 1)::INTEGER AS season,
    capital_city, avg_temp, max_gust, hours_rain, humidity
FROM country_days AS days
LEFT JOIN (
    SELECT country, date, max(tests_performed) AS tests_performed FROM covid19_tests GROUP BY ALL
) AS tested ON tested.country = days.country AND tested.date = days.date
LEFT JOIN populations ON populations.country = days.country
LEFT JOIN (
    SELECT national.country, min(capital_city) AS capital_city
    FROM national_population AS national
    JOIN country_profile USING (iso3)
    GROUP BY ALL
) AS capitals ON capitals.country = days.country
LEFT JOIN daily_weather AS sky ON sky.city = capital_city AND sky.date = days.date
