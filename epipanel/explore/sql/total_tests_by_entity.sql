-- Summed test rows per country and entity.
SELECT country, entity, sum(tests_performed)::BIGINT AS tests FROM covid19_tests GROUP BY ALL
