-- Case rows dated on a Saturday or Sunday.
SELECT * FROM covid19_basic_differences WHERE dayname(date) IN ('Saturday', 'Sunday')
