-- Daily cases per million beside the capital's weather, where the temperature is known.
-- uses: build_panel
SELECT date, country, conf_per_mil, avg_temp, max_gust, hours_rain, humidity
FROM build_panel
WHERE avg_temp IS NOT NULL
GROUP BY ALL
