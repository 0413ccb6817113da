-- Readings that name their city.
SELECT * FROM weather WHERE city IS NOT NULL
