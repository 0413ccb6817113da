-- Each test figure with its season.
SELECT *, ((month(date) - 1) // 3)::INTEGER AS season FROM covid19_tests
