-- Per month and panel column, the share of country-days with a value.
-- uses: build_panel
SELECT
    date_trunc('month', date)::DATE AS month, count(*) AS country_days, column_name,
    count(*) FILTER (known > 0) AS filled_days,
    count(*) FILTER (known > 0) * 1e2 / count(*) AS filled_perc
FROM (
    UNPIVOT (
        SELECT date, country, count(COLUMNS(* EXCLUDE (date, country)))
        FROM build_panel
        GROUP BY date, country
    ) ON COLUMNS(* EXCLUDE (date, country)) INTO NAME column_name VALUE known
)
GROUP BY month, column_name
