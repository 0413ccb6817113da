-- Every test figure with the entity that it counts.
SELECT date, country, entity, tests_performed FROM covid19_tests
