-- Each test figure with its weekend flag.
SELECT *, coalesce(isodow(date) >= 6, false)::INTEGER AS weekend FROM covid19_tests
