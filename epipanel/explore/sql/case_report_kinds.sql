-- Each case row labelled by the sign of its figure.
SELECT *, ['correction', 'none', 'new'][sign(confirmed) + 2] AS kind FROM covid19_basic_differences
